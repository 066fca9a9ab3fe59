-- The payments fact with its dimension keys.
SELECT * FROM g_fact_payments
