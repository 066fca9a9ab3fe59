SELECT date, count(*) AS rides, count(DISTINCT rider_id) AS riders, CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes
FROM (SELECT DISTINCT trip_id, CAST(started_at AS DATE) AS date, rider_id,
             CAST(trunc(date_diff('second', started_at, ended_at) / 60) AS INTEGER) AS minutes
      FROM s_trips WHERE started_at IS NOT NULL)
GROUP BY date
