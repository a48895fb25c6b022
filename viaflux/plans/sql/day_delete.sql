-- The rollup history without day 2026-03-23.
SELECT n_source AS Source, n_destination AS Destination, d_date AS Date, t_time AS Time,
       aht AS AHT, travel_time AS Travel_Time FROM minute_rollups
WHERE d_date IS DISTINCT FROM '2026-03-23'
