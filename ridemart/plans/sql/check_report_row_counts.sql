-- Row counts of the ten business reports against their expected counts.
SELECT 'rows_duration_by_weekday' AS check_name, '7' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 7 AS passed
FROM (
-- Mean ride minutes by weekday of the start date, rounded half away from zero.
SELECT strftime(d.date, '%a') AS day_of_week, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN g_dim_dates d ON f.started_date_id = d.date_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_duration_by_start_station' AS check_name, '74' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 74 AS passed
FROM (
-- Mean ride minutes by start station name; each fact row counts once per matching station row.
SELECT s.name AS trip_start_station, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN s_stations s ON f.start_station_id = s.station_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_duration_by_end_station' AS check_name, '67' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 67 AS passed
FROM (
-- Mean ride minutes by end station name; each fact row counts once per matching station row.
SELECT s.name AS trip_end_station, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN s_stations s ON f.end_station_id = s.station_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_duration_by_membership' AS check_name, '2' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 2 AS passed
FROM (
-- Mean ride minutes by the current membership flag of each matching rider row.
SELECT r.is_member, CASE WHEN count(trip_duration) > 0 THEN CAST(sign(sum(trip_duration)) * ((abs(sum(trip_duration)) * 200 + count(trip_duration)) // (2 * count(trip_duration))) AS DOUBLE) / 100 END AS avg_trip_duration
FROM g_fact_trips f LEFT JOIN s_riders r ON f.rider_id = r.rider_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_spend_by_month' AS check_name, '12' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 12 AS passed
FROM (
-- Mean over years of the monthly payment totals per calendar month, in exact cents.
SELECT month,
       CASE WHEN count(cents) > 0 THEN CAST(sign(sum(cents)) * ((abs(sum(cents)) * 2 + count(cents)) // (2 * count(cents))) AS DOUBLE) / 100 END AS avg_monthly_amount
FROM (SELECT substring(label, 1, 2) AS month, CAST(total * 100 AS HUGEINT) AS cents
      FROM (SELECT strftime(d.date, '%m-%Y') AS label, sum(p.amount) AS total
            FROM g_fact_payments p LEFT JOIN g_dim_dates d ON p.date_id = d.date_id GROUP BY 1))
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_spend_by_quarter' AS check_name, '4' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 4 AS passed
FROM (
-- Sum of the rounded seasonal monthly means per quarter; a NULL month falls in quarter 4.
SELECT CAST(CASE WHEN TRY_CAST(month AS INTEGER) BETWEEN 1 AND 3 THEN 1
                 WHEN TRY_CAST(month AS INTEGER) BETWEEN 4 AND 6 THEN 2
                 WHEN TRY_CAST(month AS INTEGER) BETWEEN 7 AND 9 THEN 3 ELSE 4 END AS INTEGER) AS quarter,
       CAST(sum(mean_cents) AS DOUBLE) / 100 AS quarterly_amount
FROM (SELECT month,
             CASE WHEN count(cents) > 0 THEN sign(sum(cents)) * ((abs(sum(cents)) * 2 + count(cents)) // (2 * count(cents))) END AS mean_cents
      FROM (SELECT substring(label, 1, 2) AS month, CAST(total * 100 AS HUGEINT) AS cents
            FROM (SELECT strftime(d.date, '%m-%Y') AS label, sum(p.amount) AS total
                  FROM g_fact_payments p LEFT JOIN g_dim_dates d ON p.date_id = d.date_id GROUP BY 1))
      GROUP BY 1)
GROUP BY 1 ORDER BY 1
)
UNION ALL
SELECT 'rows_spend_by_year' AS check_name, '10' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 10 AS passed
FROM (
-- Total payments per year text of the payment date.
SELECT strftime(d.date, '%Y') AS year, CAST(sum(p.amount) AS DOUBLE) AS yearly_amount
FROM g_fact_payments p LEFT JOIN g_dim_dates d ON p.date_id = d.date_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_spend_by_signup_age' AS check_name, '69' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 69 AS passed
FROM (
-- Total payments by calendar-year age at account start, each payment once per matching rider row.
SELECT CAST(year(r.account_start) - year(r.birthday) AS INTEGER) AS age_at_creation,
       CAST(sum(p.amount) AS DOUBLE) AS amount_per_age
FROM g_fact_payments p LEFT JOIN s_riders r ON p.rider_id = r.rider_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
)
UNION ALL
SELECT 'rows_member_spend_by_ride_month' AS check_name, '116' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 116 AS passed
FROM (
-- Stated as the plain pairing of every member ride with every payment of the rider.
SELECT f.rider_id, strftime(d.date, '%B') AS month, CAST(sum(p.amount) AS DOUBLE) AS total_amount
FROM g_fact_trips f
JOIN s_riders r ON f.rider_id = r.rider_id AND r.is_member
LEFT JOIN g_fact_payments p ON f.rider_id = p.rider_id
LEFT JOIN g_dim_dates d ON f.started_date_id = d.date_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
)
UNION ALL
SELECT 'rows_member_spend_by_minutes' AS check_name, '116' AS expected, CAST(count(*) AS VARCHAR) AS observed,
       count(*) = 116 AS passed
FROM (
-- Regroups the per-duration amounts by amount, summing each distinct duration once.
SELECT rider_id, month, CAST(amount AS DOUBLE) AS total_amount, CAST(sum(trip_duration) AS BIGINT) AS trip_duration
FROM (SELECT f.rider_id, strftime(d.date, '%B') AS month, f.trip_duration, sum(p.amount) AS amount
      FROM g_fact_trips f
      JOIN s_riders r ON f.rider_id = r.rider_id AND r.is_member
      LEFT JOIN g_fact_payments p ON f.rider_id = p.rider_id
      LEFT JOIN g_dim_dates d ON f.started_date_id = d.date_id
      GROUP BY 1, 2, 3)
GROUP BY rider_id, month, amount ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
)
