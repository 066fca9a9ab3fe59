-- Actual payment total per calendar year and quarter.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(sum(amount) AS DOUBLE) AS amount
FROM s_payments GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
