-- Report rows with a ride age below 5, and with an age at account start above 150.
SELECT 'duration_by_rider_age_no_age_below_5' AS check_name, '0' AS expected,
       CAST(count(*) FILTER (WHERE rider_age < 5) AS VARCHAR) AS observed, count(*) FILTER (WHERE rider_age < 5) = 0 AS passed
FROM (SELECT rider_age FROM g_fact_trips GROUP BY 1)
UNION ALL
SELECT 'spend_by_signup_age_no_age_above_150', '0',
       CAST(count(*) FILTER (WHERE age > 150) AS VARCHAR), count(*) FILTER (WHERE age > 150) = 0
FROM (SELECT CAST(year(r.account_start) - year(r.birthday) AS INTEGER) AS age
      FROM g_fact_payments p LEFT JOIN s_riders r ON p.rider_id = r.rider_id GROUP BY 1)
