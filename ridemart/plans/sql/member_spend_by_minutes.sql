-- Regroups the per-duration amounts by amount, summing each distinct duration once.
SELECT rider_id, month, CAST(amount AS DOUBLE) AS total_amount, CAST(sum(trip_duration) AS BIGINT) AS trip_duration
FROM (SELECT f.rider_id, strftime(d.date, '%B') AS month, f.trip_duration, sum(p.amount) AS amount
      FROM g_fact_trips f
      JOIN s_riders r ON f.rider_id = r.rider_id AND r.is_member
      LEFT JOIN g_fact_payments p ON f.rider_id = p.rider_id
      LEFT JOIN g_dim_dates d ON f.started_date_id = d.date_id
      GROUP BY 1, 2, 3)
GROUP BY rider_id, month, amount ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
