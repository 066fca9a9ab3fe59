-- Total payments per year text of the payment date.
SELECT strftime(d.date, '%Y') AS year, CAST(sum(p.amount) AS DOUBLE) AS yearly_amount
FROM g_fact_payments p LEFT JOIN g_dim_dates d ON p.date_id = d.date_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
