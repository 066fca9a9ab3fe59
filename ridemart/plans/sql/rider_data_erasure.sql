-- The rider dimension without personal data of riders whose accounts all closed before 2020.
SELECT rider_id, CASE WHEN NOT due THEN first END AS first, CASE WHEN NOT due THEN last END AS last,
       CASE WHEN NOT due THEN address END AS address, CASE WHEN NOT due THEN birthday END AS birthday,
       account_start, account_end, is_member
FROM (SELECT *, rider_id IS NOT NULL
                AND max(coalesce(account_end, DATE '9999-12-31')) OVER (PARTITION BY rider_id) < DATE '2020-01-01' AS due
      FROM s_riders)
