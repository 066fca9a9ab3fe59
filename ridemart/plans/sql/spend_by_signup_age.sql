-- Total payments by calendar-year age at account start, each payment once per matching rider row.
SELECT CAST(year(r.account_start) - year(r.birthday) AS INTEGER) AS age_at_creation,
       CAST(sum(p.amount) AS DOUBLE) AS amount_per_age
FROM g_fact_payments p LEFT JOIN s_riders r ON p.rider_id = r.rider_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
