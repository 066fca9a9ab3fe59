-- Members per sign-up year, counted in every year until they leave or the last sign-up year.
WITH a AS (SELECT rider_id, CAST(year(min(account_start)) AS INTEGER) AS s, CAST(year(max(account_end)) AS INTEGER) AS e, coalesce(bool_or(is_member), false) AS m
           FROM s_riders WHERE rider_id IS NOT NULL GROUP BY 1),
     y AS (SELECT CAST(unnest(range((SELECT min(s) FROM a), (SELECT max(s) FROM a) + 1)) AS INTEGER) AS year),
     c AS (SELECT s, count(*) AS n FROM a WHERE m GROUP BY 1)
SELECT a.s AS signup_year, y.year, CAST(count(*) AS BIGINT) AS members, CAST(c.n AS BIGINT) AS cohort_members,
       CAST((count(*) * 200 + c.n) // (2 * c.n) AS DOUBLE) / 100 AS share
FROM a JOIN c ON a.s = c.s JOIN y ON y.year >= a.s AND (a.e IS NULL OR y.year <= a.e)
WHERE a.m GROUP BY a.s, y.year, c.n ORDER BY 1, 2
