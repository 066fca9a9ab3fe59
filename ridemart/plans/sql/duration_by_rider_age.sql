-- Mean ride minutes by the rider's age on the ride date.
SELECT rider_age, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
