-- The trips fact with its dimension keys.
SELECT * FROM g_fact_trips
