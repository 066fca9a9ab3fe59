SELECT trip_id, any_value(rider_id) AS rider_id,
       CASE WHEN any_value(started_at) IS NOT NULL AND count(account_start) > 0
            THEN coalesce(bool_or(is_member AND account_start <= CAST(started_at AS DATE)
                                  AND (account_end IS NULL OR CAST(started_at AS DATE) < account_end)), false) END AS was_member
FROM (SELECT DISTINCT trip_id, rider_id, started_at FROM s_trips)
LEFT JOIN (SELECT rider_id AS rider, account_start, max(account_end) AS account_end, coalesce(bool_or(is_member), false) AS is_member
           FROM s_riders WHERE rider_id IS NOT NULL AND account_start IS NOT NULL GROUP BY ALL) ON rider_id = rider
GROUP BY trip_id
