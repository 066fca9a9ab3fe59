-- Row counts of the four typed feeds: typing keeps every row.
SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM s_trips
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT) FROM s_payments
UNION ALL SELECT 'riders', CAST(count(*) AS BIGINT) FROM s_riders
UNION ALL SELECT 'stations', CAST(count(*) AS BIGINT) FROM s_stations
