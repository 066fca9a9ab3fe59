-- Row counts of the seven gold tables.
SELECT 'fact_trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM g_fact_trips
UNION ALL SELECT 'fact_payments', CAST(count(*) AS BIGINT) FROM g_fact_payments
UNION ALL SELECT 'dim_riders', CAST(count(*) AS BIGINT) FROM s_riders
UNION ALL SELECT 'dim_stations', CAST(count(*) AS BIGINT) FROM s_stations
UNION ALL SELECT 'dim_bikes', CAST(count(*) AS BIGINT) FROM g_dim_bikes
UNION ALL SELECT 'dim_dates', CAST(count(*) AS BIGINT) FROM g_dim_dates
UNION ALL SELECT 'dim_times', CAST(count(*) AS BIGINT) FROM g_dim_times
