-- Trips whose rider or station reference is NULL, or names no typed rider or station.
SELECT 'rider_id' AS reference,
       CAST(count(*) FILTER (WHERE rider_id IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM s_riders WHERE rider_id IS NOT NULL)) AS BIGINT) AS unknown,
       CAST(count(DISTINCT rider_id) FILTER (WHERE rider_id NOT IN (SELECT rider_id FROM s_riders WHERE rider_id IS NOT NULL)) AS BIGINT) AS distinct_unknown
FROM s_trips
UNION ALL
SELECT 'start_station_id',
       count(*) FILTER (WHERE start_station_id IS NULL),
       count(*) FILTER (WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM s_stations)),
       count(DISTINCT start_station_id) FILTER (WHERE start_station_id NOT IN (SELECT station_id FROM s_stations))
FROM s_trips
UNION ALL
SELECT 'end_station_id',
       count(*) FILTER (WHERE end_station_id IS NULL),
       count(*) FILTER (WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM s_stations)),
       count(DISTINCT end_station_id) FILTER (WHERE end_station_id NOT IN (SELECT station_id FROM s_stations))
FROM s_trips
