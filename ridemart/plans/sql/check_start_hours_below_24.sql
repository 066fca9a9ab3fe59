-- Rows of the by-hour report, and those whose hour reads as a whole number below 24.
SELECT 'duration_by_hour_hours_below_24' AS check_name, CAST(count(*) AS VARCHAR) AS expected,
       CAST(count(*) FILTER (WHERE TRY_CAST(trip_start_time AS INTEGER) < 24) AS VARCHAR) AS observed,
       count(*) = count(*) FILTER (WHERE TRY_CAST(trip_start_time AS INTEGER) < 24) AS passed
FROM (SELECT substring(t.time, 1, 2) AS trip_start_time
      FROM g_fact_trips f LEFT JOIN g_dim_times t ON f.started_time_id = t.time_id GROUP BY 1)
