-- Mean ride minutes by the current membership flag of each matching rider row.
SELECT r.is_member, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN s_riders r ON f.rider_id = r.rider_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
