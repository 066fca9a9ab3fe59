-- Number of payment rows and the exact sum of all amounts.
SELECT CAST(count(*) AS BIGINT) AS payment_rows, CAST(sum(amount) AS DOUBLE) AS total_amount FROM s_payments
