-- Rides started and ended per station id and day.
SELECT station_id, date, CAST(sum(started) AS BIGINT) AS rides_started, CAST(sum(ended) AS BIGINT) AS rides_ended
FROM (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, 1 AS started, 0 AS ended FROM (SELECT DISTINCT * FROM s_trips)
      UNION ALL
      SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM (SELECT DISTINCT * FROM s_trips))
WHERE station_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
