-- Vehicles of every catalog route on every day with traffic, and their share of the plaza's.
WITH srcs AS (SELECT name AS plaza, unnest(source).id AS n_source FROM toll_plazas),
dsts AS (SELECT name AS plaza, unnest(destination).id AS n_destination FROM toll_plazas),
catalog AS (SELECT DISTINCT plaza, n_source, n_destination FROM srcs JOIN dsts USING (plaza)),
counted AS (
    SELECT c.plaza, r.d_date, c.n_source, c.n_destination, r.aht
    FROM minute_rollups r JOIN catalog c ON c.n_source = r.n_source AND c.n_destination = r.n_destination
    WHERE regexp_full_match(r.d_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r.d_date AS DATE) IS NOT NULL
),
days AS (SELECT DISTINCT d_date FROM counted),
totals AS (
    SELECT g.plaza, d.d_date, g.n_source, g.n_destination, CAST(coalesce(sum(k.aht), 0) AS BIGINT) AS vehicles
    FROM catalog g CROSS JOIN days d
    LEFT JOIN counted k ON k.plaza = g.plaza AND k.d_date = d.d_date
                       AND k.n_source = g.n_source AND k.n_destination = g.n_destination
    GROUP BY ALL
)
SELECT plaza, d_date, n_source, n_destination, vehicles,
       CAST(sum(vehicles) OVER (PARTITION BY plaza, d_date) AS BIGINT) AS plaza_vehicles,
       vehicles / nullif(sum(vehicles) OVER (PARTITION BY plaza, d_date), 0) AS share
FROM totals
