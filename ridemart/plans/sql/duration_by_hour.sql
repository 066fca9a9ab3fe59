-- Mean ride minutes by start hour.
SELECT substring(t.time, 1, 2) AS trip_start_time, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN g_dim_times t ON f.started_time_id = t.time_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
