-- Rider ids held by two or more typed rider rows, with the number of distinct rows among them.
SELECT rider_id, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM s_riders r2 WHERE r2.rider_id = r.rider_id)) AS BIGINT) AS versions
FROM s_riders r WHERE rider_id IS NOT NULL
GROUP BY rider_id HAVING count(*) > 1 ORDER BY 1
