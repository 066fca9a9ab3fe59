-- The rider dimension: typed riders, every row kept.
SELECT * FROM s_riders
