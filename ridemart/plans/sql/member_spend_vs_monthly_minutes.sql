-- Per member and calendar month holding a ride or a payment: minutes ridden and amount paid.
WITH members AS (SELECT DISTINCT rider_id FROM s_riders WHERE is_member AND rider_id IS NOT NULL),
rides AS (SELECT DISTINCT rider_id, trip_id, year(started_at) AS year, month(started_at) AS month,
                 sign(date_diff('second', started_at, ended_at)) * (abs(date_diff('second', started_at, ended_at)) // 60) AS minutes
          FROM s_trips WHERE started_at IS NOT NULL AND rider_id IS NOT NULL),
mins AS (SELECT rider_id, year, month, sum(minutes) AS minutes FROM rides GROUP BY 1, 2, 3),
pays AS (SELECT DISTINCT rider_id, payment_id, year(date) AS year, month(date) AS month, amount
         FROM s_payments WHERE date IS NOT NULL AND rider_id IS NOT NULL),
paid AS (SELECT rider_id, year, month, sum(amount) AS amount FROM pays GROUP BY 1, 2, 3)
SELECT coalesce(m.rider_id, p.rider_id) AS rider_id, CAST(coalesce(m.year, p.year) AS INTEGER) AS year,
       CAST(coalesce(m.month, p.month) AS INTEGER) AS month,
       CAST(coalesce(m.minutes, 0) AS BIGINT) AS minutes, CAST(coalesce(p.amount, 0) AS DOUBLE) AS amount
FROM mins m FULL OUTER JOIN paid p ON m.rider_id = p.rider_id AND m.year = p.year AND m.month = p.month
WHERE coalesce(m.rider_id, p.rider_id) IN (SELECT rider_id FROM members)
ORDER BY 1, 2, 3
