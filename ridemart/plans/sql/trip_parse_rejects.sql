-- Raw trip values that typing turns into NULL, one row per input row and column.
SELECT t.trip_id, 'started_at' AS "column", t.started_at AS value FROM trips t
WHERE t.started_at IS NOT NULL AND NOT coalesce(regexp_full_match(t.started_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                                             AND try_strptime(t.started_at, '%d/%m/%Y %H:%M') IS NOT NULL, false)
UNION ALL
SELECT t.trip_id, 'ended_at', t.ended_at FROM trips t
WHERE t.ended_at IS NOT NULL AND NOT coalesce(regexp_full_match(t.ended_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                                           AND try_strptime(t.ended_at, '%d/%m/%Y %H:%M') IS NOT NULL, false)
UNION ALL
SELECT t.trip_id, 'rider_id', t.rider_id FROM trips t
WHERE t.rider_id IS NOT NULL AND NOT coalesce(regexp_full_match(t.rider_id, '\s*[+-]?[0-9]+\s*')
                                           AND TRY_CAST(trim(t.rider_id) AS INTEGER) IS NOT NULL, false)
