-- Feed row counts against the row counts of the typed tables and the payment fact.
SELECT 'rows_kept_' || name AS check_name, CAST(expected AS VARCHAR) AS expected, CAST(observed AS VARCHAR) AS observed,
       expected = observed AS passed
FROM (SELECT 'trips' AS name, (SELECT count(*) FROM trips) AS expected, (SELECT count(*) FROM s_trips) AS observed
      UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM s_payments)
      UNION ALL SELECT 'riders', (SELECT count(*) FROM riders), (SELECT count(*) FROM s_riders)
      UNION ALL SELECT 'stations', (SELECT count(*) FROM stations), (SELECT count(*) FROM s_stations)
      UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM g_fact_payments))
