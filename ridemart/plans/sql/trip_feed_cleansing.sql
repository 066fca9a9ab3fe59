SELECT *, CASE WHEN started_at IS NULL THEN 'no start'
               WHEN ended_at IS NULL THEN 'no end'
               WHEN ended_at <= started_at THEN 'not after start' END AS reason
FROM (SELECT DISTINCT trip_id, nullif(lower(trim(rideable_type, ' ')), '') AS rideable_type,
             CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M')
                  WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M:%S')
                  WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END AS started_at,
             CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M')
                  WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M:%S')
                  WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') END AS ended_at,
             nullif(upper(trim(start_station_id, ' ')), '') AS start_station_id, nullif(upper(trim(end_station_id, ' ')), '') AS end_station_id,
             CASE WHEN regexp_full_match(rider_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rider_id) AS INTEGER) END AS rider_id
      FROM trips)
