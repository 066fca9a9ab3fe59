-- The typed payments feed, every row kept.
SELECT * FROM s_payments
