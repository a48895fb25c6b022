-- The rollup history appended twice to an empty aggr table.
SELECT n_source AS Source, n_destination AS Destination, d_date AS Date, t_time AS Time,
       aht AS AHT, travel_time AS Travel_Time FROM minute_rollups
UNION ALL
SELECT n_source AS Source, n_destination AS Destination, d_date AS Date, t_time AS Time,
       aht AS AHT, travel_time AS Travel_Time FROM minute_rollups
