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
