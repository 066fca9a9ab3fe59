-- The typed riders feed, every row kept.
SELECT * FROM s_riders
