-- Stored rollup rows out of source 14, any destination.
SELECT * FROM minute_rollups WHERE n_source = 14
