-- Row counts of all fifteen tables of one refresh, by layer.
SELECT 'bronze' AS layer, 'trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM trips
UNION ALL SELECT 'bronze', 'payments', CAST(count(*) AS BIGINT) FROM payments
UNION ALL SELECT 'bronze', 'riders', CAST(count(*) AS BIGINT) FROM riders
UNION ALL SELECT 'bronze', 'stations', CAST(count(*) AS BIGINT) FROM stations
UNION ALL SELECT 'silver', 'trips', CAST(count(*) AS BIGINT) FROM s_trips
UNION ALL SELECT 'silver', 'payments', CAST(count(*) AS BIGINT) FROM s_payments
UNION ALL SELECT 'silver', 'riders', CAST(count(*) AS BIGINT) FROM s_riders
UNION ALL SELECT 'silver', 'stations', CAST(count(*) AS BIGINT) FROM s_stations
UNION ALL SELECT 'gold', 'fact_trips', CAST(count(*) AS BIGINT) FROM g_fact_trips
UNION ALL SELECT 'gold', 'fact_payments', CAST(count(*) AS BIGINT) FROM g_fact_payments
UNION ALL SELECT 'gold', 'dim_riders', CAST(count(*) AS BIGINT) FROM s_riders
UNION ALL SELECT 'gold', 'dim_stations', CAST(count(*) AS BIGINT) FROM s_stations
UNION ALL SELECT 'gold', 'dim_bikes', CAST(count(*) AS BIGINT) FROM g_dim_bikes
UNION ALL SELECT 'gold', 'dim_dates', CAST(count(*) AS BIGINT) FROM g_dim_dates
UNION ALL SELECT 'gold', 'dim_times', CAST(count(*) AS BIGINT) FROM g_dim_times
