-- Rides and mean ride minutes per weekday and start hour; copies of a trip count once.
SELECT strftime(started_at, '%a') AS day_of_week, strftime(started_at, '%H') AS trip_start_time, CAST(count(*) AS BIGINT) AS rides,
       CASE WHEN count(m) > 0 THEN CAST(sign(sum(m)) * ((abs(sum(m)) * 200 + count(m)) // (2 * count(m))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM (SELECT DISTINCT trip_id, started_at, CAST(trunc((epoch(ended_at) - epoch(started_at)) / 60) AS BIGINT) AS m FROM s_trips)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
