-- Mean over years of the monthly payment totals per calendar month, in exact cents.
SELECT month,
       CASE WHEN count(cents) > 0 THEN CAST(sign(sum(cents)) * ((abs(sum(cents)) * 2 + count(cents)) // (2 * count(cents))) AS DOUBLE) / 100 END AS avg_monthly_amount
FROM (SELECT substring(label, 1, 2) AS month, CAST(total * 100 AS HUGEINT) AS cents
      FROM (SELECT strftime(d.date, '%m-%Y') AS label, sum(p.amount) AS total
            FROM g_fact_payments p LEFT JOIN g_dim_dates d ON p.date_id = d.date_id GROUP BY 1))
GROUP BY 1 ORDER BY 1 NULLS FIRST
