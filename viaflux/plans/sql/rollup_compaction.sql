-- Repeated rows of one minute and route merged: summed count, fastest positive time.
SELECT n_source, n_destination, d_date, t_time,
       sum(aht) AS aht,
       coalesce(min(CASE WHEN travel_time > 0 THEN travel_time END), 0) AS travel_time,
       count(*) AS n_rows
FROM minute_rollups
GROUP BY n_source, n_destination, d_date, t_time
