-- Mean ride minutes by weekday of the start date, rounded half away from zero.
SELECT strftime(d.date, '%a') AS day_of_week, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN g_dim_dates d ON f.started_date_id = d.date_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
