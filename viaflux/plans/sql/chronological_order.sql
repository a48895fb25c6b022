-- Every stored rollup row in order of day, then minute, both as text.
SELECT * FROM minute_rollups ORDER BY d_date, t_time
