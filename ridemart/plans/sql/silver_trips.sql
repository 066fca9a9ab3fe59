-- The typed trips feed, every row kept.
SELECT * FROM s_trips
