-- Per member with dated rides: distinct rides, active months, their ratio and lifetime payments.
WITH members AS (SELECT DISTINCT rider_id FROM s_riders WHERE is_member AND rider_id IS NOT NULL),
rides AS (SELECT rider_id, count(DISTINCT trip_id) AS rides,
                 count(DISTINCT strftime(started_at, '%Y-%m')) AS active_months
          FROM s_trips WHERE started_at IS NOT NULL AND rider_id IS NOT NULL GROUP BY 1),
paid AS (SELECT rider_id, sum(amount) AS total
         FROM (SELECT DISTINCT rider_id, payment_id, amount FROM s_payments WHERE rider_id IS NOT NULL) GROUP BY 1)
SELECT r.rider_id, CAST(r.rides AS BIGINT) AS rides, CAST(r.active_months AS BIGINT) AS active_months,
       CAST((r.rides * 200 + r.active_months) // (2 * r.active_months) AS DOUBLE) / 100 AS rides_per_month,
       CAST(coalesce(p.total, 0) AS DOUBLE) AS amount
FROM rides r JOIN members m ON r.rider_id = m.rider_id LEFT JOIN paid p ON r.rider_id = p.rider_id
ORDER BY 1
