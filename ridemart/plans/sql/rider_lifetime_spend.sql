-- Payment rows and lifetime amount per rider id.
SELECT rider_id, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DOUBLE) AS amount
FROM s_payments GROUP BY 1 ORDER BY 1 NULLS FIRST
