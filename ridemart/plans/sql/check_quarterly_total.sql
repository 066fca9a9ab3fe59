-- The quarterly figures (sums of rounded seasonal monthly means) added up, against the control total.
SELECT 'spend_by_quarter_total' AS check_name, '2140702.72' AS expected,
       coalesce(CAST(CAST(CAST(sum(mean_cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR), 'NULL') AS observed,
       coalesce(CAST(CAST(sum(mean_cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) = 2140702.72, false) AS passed
FROM (SELECT month,
             CASE WHEN count(cents) > 0 THEN sign(sum(cents)) * ((abs(sum(cents)) * 2 + count(cents)) // (2 * count(cents))) END AS mean_cents
      FROM (SELECT substring(label, 1, 2) AS month, CAST(total * 100 AS HUGEINT) AS cents
            FROM (SELECT strftime(d.date, '%m-%Y') AS label, sum(p.amount) AS total
                  FROM g_fact_payments p LEFT JOIN g_dim_dates d ON p.date_id = d.date_id GROUP BY 1))
      GROUP BY 1)
