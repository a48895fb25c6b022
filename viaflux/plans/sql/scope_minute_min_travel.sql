-- Smallest stored travel time per minute, zeros included, per source, destination and route.
WITH srcs AS (
    SELECT plaza, s.id AS n_source, s.name AS source_name
    FROM (SELECT name AS plaza, unnest(source) AS s FROM toll_plazas)
),
dsts AS (
    SELECT plaza, d.id AS n_destination, d.name AS destination_name
    FROM (SELECT name AS plaza, unnest(destination) AS d FROM toll_plazas)
),
catalog AS (
    SELECT plaza, n_source, source_name, n_destination, destination_name
    FROM srcs JOIN dsts USING (plaza)
),
usable AS (
    SELECT c.plaza, r.n_source, r.n_destination, r.d_date, r.t_time, r.aht, r.travel_time,
           CAST(substr(r.t_time, 1, 2) AS INTEGER) * 60 + CAST(substr(r.t_time, 4, 2) AS INTEGER) AS minute_of_day
    FROM minute_rollups r JOIN catalog c USING (n_source, n_destination)
    WHERE regexp_full_match(r.d_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(r.d_date, '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(r.t_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
      AND r.t_time > '00:10'
),
scoped AS (
    SELECT plaza, 'total' AS scope, NULL::BIGINT AS n_source, NULL::BIGINT AS n_destination,
           d_date, minute_of_day, aht, travel_time FROM usable
    UNION ALL
    SELECT plaza, 'source', n_source, NULL::BIGINT, d_date, minute_of_day, aht, travel_time FROM usable
    UNION ALL
    SELECT plaza, 'destination', NULL::BIGINT, n_destination, d_date, minute_of_day, aht, travel_time FROM usable
    UNION ALL
    SELECT plaza, 'route', n_source, n_destination, d_date, minute_of_day, aht, travel_time FROM usable
)
SELECT plaza, scope, n_source, n_destination, d_date, printf('%02d:%02d', minute_of_day // 60, minute_of_day % 60) AS t_time, min(travel_time) AS travel_time
FROM scoped
WHERE scope <> 'total'
GROUP BY plaza, scope, n_source, n_destination, d_date, minute_of_day
