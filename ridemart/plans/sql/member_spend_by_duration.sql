-- Stated as the plain pairing of every member ride with every payment of the rider.
SELECT f.rider_id, strftime(d.date, '%B') AS month, f.trip_duration, CAST(sum(p.amount) AS DOUBLE) AS total_amount
FROM g_fact_trips f
JOIN s_riders r ON f.rider_id = r.rider_id AND r.is_member
LEFT JOIN g_fact_payments p ON f.rider_id = p.rider_id
LEFT JOIN g_dim_dates d ON f.started_date_id = d.date_id
GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
