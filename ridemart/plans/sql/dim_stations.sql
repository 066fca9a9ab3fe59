-- The station dimension: typed stations, every row kept.
SELECT * FROM s_stations
