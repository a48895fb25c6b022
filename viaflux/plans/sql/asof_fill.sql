-- Each catalog route's latest known travel time at every grid minute of its day.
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
),
stats AS (
    SELECT plaza, scope, n_source, n_destination, d_date, minute_of_day,
           sum(aht) AS n, min(travel_time) AS v_all,
           min(CASE WHEN travel_time > 0 THEN travel_time END) AS v_known
    FROM scoped
    GROUP BY ALL
),
members AS (
    SELECT name AS plaza, 'total' AS scope, NULL::BIGINT AS n_source, NULL::BIGINT AS n_destination FROM toll_plazas
    UNION ALL SELECT plaza, 'source', n_source, NULL::BIGINT FROM srcs
    UNION ALL SELECT plaza, 'destination', NULL::BIGINT, n_destination FROM dsts
    UNION ALL SELECT plaza, 'route', n_source, n_destination FROM catalog
),
days AS (
    SELECT strftime(d, '%Y-%m-%d') AS d_date
    FROM (SELECT unnest(generate_series(min(CAST(d_date AS DATE)) - INTERVAL 0 DAY,
                                        max(CAST(d_date AS DATE)), INTERVAL 1 DAY)) AS d FROM usable)
),
grid AS (
    SELECT f.*, g.minute_of_day
    FROM (SELECT m.*, d.d_date FROM members m CROSS JOIN days d WHERE m.scope IN ('route')) f CROSS JOIN (SELECT unnest(range(11, 1440)) AS minute_of_day) g
),
cells AS (
    SELECT f.*, coalesce(s.n, 0) AS n, CASE WHEN s.v_all > 0 THEN s.v_all END AS known
    FROM grid f LEFT JOIN stats s
      ON s.plaza = f.plaza AND s.scope = f.scope
     AND s.n_source IS NOT DISTINCT FROM f.n_source
     AND s.n_destination IS NOT DISTINCT FROM f.n_destination
     AND s.d_date = f.d_date AND s.minute_of_day = f.minute_of_day
),
filled AS (
    SELECT f.*,
           sum(n) OVER (PARTITION BY f.plaza, f.scope, f.n_source, f.n_destination, f.d_date ORDER BY minute_of_day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n10,
           last_value(known IGNORE NULLS) OVER (PARTITION BY f.plaza, f.scope, f.n_source, f.n_destination, f.d_date ORDER BY minute_of_day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
    FROM cells f
),
series AS (
    SELECT f.*,
           printf('%02d:%02d', f.minute_of_day // 60, f.minute_of_day % 60) AS t_time,
           CASE WHEN f.minute_of_day >= 20 THEN 6.0 * n10 END AS vehicles_per_hour,
           CASE WHEN f.minute_of_day >= 15
                 AND count(ff) OVER (PARTITION BY f.plaza, f.scope, f.n_source, f.n_destination, f.d_date ORDER BY f.minute_of_day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
                THEN min(ff) OVER (PARTITION BY f.plaza, f.scope, f.n_source, f.n_destination, f.d_date ORDER BY f.minute_of_day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) / 60.0
           END AS travel_minutes
    FROM filled f
)
SELECT plaza, n_source, n_destination, d_date, t_time, ff AS travel_time FROM series
