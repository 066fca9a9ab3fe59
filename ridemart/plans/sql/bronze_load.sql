-- Row counts of the four feeds, which the bronze tables copy unchanged.
SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM trips
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT) FROM payments
UNION ALL SELECT 'riders', CAST(count(*) AS BIGINT) FROM riders
UNION ALL SELECT 'stations', CAST(count(*) AS BIGINT) FROM stations
