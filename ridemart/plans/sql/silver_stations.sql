-- The typed stations feed, every row kept.
SELECT * FROM s_stations
