-- The dates dimension: observed values numbered ascending, NULL first.
SELECT * FROM g_dim_dates
