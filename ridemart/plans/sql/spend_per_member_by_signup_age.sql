-- Paying members per age at account start: members, their payments and the mean per member.
SELECT a.age_at_creation, CAST(count(*) AS BIGINT) AS members, CAST(sum(p.total) AS DOUBLE) AS amount,
       CAST(sign(sum(p.total)) * ((abs(CAST(sum(p.total) * 100 AS HUGEINT)) * 2 + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS amount_per_member
FROM (SELECT DISTINCT rider_id, CAST(year(account_start) - year(birthday) AS INTEGER) AS age_at_creation
      FROM s_riders WHERE is_member AND rider_id IS NOT NULL) a
JOIN (SELECT rider_id, sum(amount) AS total FROM s_payments
      WHERE rider_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1) p ON a.rider_id = p.rider_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
