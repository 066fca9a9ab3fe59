s_trips AS (
    SELECT trip_id, rideable_type,
           CASE WHEN regexp_full_match(started_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS started_at,
           CASE WHEN regexp_full_match(ended_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS ended_at,
           start_station_id, end_station_id,
           CASE WHEN regexp_full_match(rider_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rider_id) AS INTEGER) END AS rider_id
    FROM trips
),
s_payments AS (
    SELECT CASE WHEN regexp_full_match(payment_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(payment_id) AS INTEGER) END AS payment_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
           CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount,
           CASE WHEN regexp_full_match(rider_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rider_id) AS INTEGER) END AS rider_id
    FROM payments
),
s_riders AS (
    SELECT CASE WHEN regexp_full_match(rider_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rider_id) AS INTEGER) END AS rider_id,
           first, last, address,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthday AS DATE) END AS birthday,
           CASE WHEN regexp_full_match(account_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(account_start AS DATE) END AS account_start,
           CASE WHEN regexp_full_match(account_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(account_end AS DATE) END AS account_end,
           CASE WHEN lower(trim(is_member)) IN ('t', 'true', 'y', 'yes', '1') THEN true
                WHEN lower(trim(is_member)) IN ('f', 'false', 'n', 'no', '0') THEN false END AS is_member
    FROM riders
),
s_stations AS (
    SELECT station_id, name,
           CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(longitude) AS FLOAT) END AS longitude,
           CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim(latitude) AS FLOAT) END AS latitude
    FROM stations
),
g_dim_bikes AS (
    SELECT CAST(row_number() OVER (ORDER BY rideable_type ASC NULLS FIRST) AS INTEGER) AS bike_id, rideable_type
    FROM (SELECT DISTINCT rideable_type FROM s_trips)
),
g_dim_dates AS (
    SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS INTEGER) AS date_id, date
    FROM (SELECT CAST(started_at AS DATE) AS date FROM s_trips
          UNION SELECT CAST(ended_at AS DATE) FROM s_trips
          UNION SELECT date FROM s_payments)
),
g_dim_times AS (
    SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS FIRST) AS INTEGER) AS time_id, time
    FROM (SELECT strftime(started_at, '%H:%M') AS time FROM s_trips
          UNION SELECT strftime(ended_at, '%H:%M') FROM s_trips)
),
g_trip_parts AS (
    SELECT t.*, CAST(started_at AS DATE) AS sd, strftime(started_at, '%H:%M') AS st,
           CAST(ended_at AS DATE) AS ed, strftime(ended_at, '%H:%M') AS et,
           date_diff('second', started_at, ended_at) AS secs
    FROM s_trips t
),
g_fact_trips AS (
    SELECT p.trip_id, p.rider_id, b.bike_id, p.start_station_id, p.end_station_id,
           d1.date_id AS started_date_id, t1.time_id AS started_time_id,
           d2.date_id AS ended_date_id, t2.time_id AS ended_time_id,
           CAST(sign(p.secs) * (abs(p.secs) // 60) AS INTEGER) AS trip_duration,
           CAST(sign(date_diff('day', r.birthday, p.sd)) * (abs(date_diff('day', r.birthday, p.sd)) // 365) AS INTEGER) AS rider_age
    FROM g_trip_parts p
    LEFT JOIN g_dim_bikes b ON p.rideable_type = b.rideable_type
    LEFT JOIN g_dim_dates d1 ON p.sd = d1.date
    LEFT JOIN g_dim_dates d2 ON p.ed = d2.date
    LEFT JOIN g_dim_times t1 ON p.st = t1.time
    LEFT JOIN g_dim_times t2 ON p.et = t2.time
    LEFT JOIN s_riders r ON p.rider_id = r.rider_id
),
g_fact_payments AS (
    SELECT p.payment_id, p.rider_id, d.date_id, p.amount
    FROM s_payments p LEFT JOIN g_dim_dates d ON p.date = d.date
)
