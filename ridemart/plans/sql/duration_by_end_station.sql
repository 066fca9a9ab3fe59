-- Mean ride minutes by end station name; each fact row counts once per matching station row.
SELECT s.name AS trip_end_station, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN s_stations s ON f.end_station_id = s.station_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
