-- Every stored rollup row of one day, in minute order, nothing merged.
SELECT * FROM minute_rollups WHERE d_date = '2026-03-23' ORDER BY t_time
