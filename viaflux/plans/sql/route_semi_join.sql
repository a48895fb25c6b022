-- Stored rollup rows whose route is in some plaza's catalog, never multiplied.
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
)
SELECT * FROM minute_rollups r
WHERE EXISTS (SELECT 1 FROM catalog c WHERE c.n_source = r.n_source AND c.n_destination = r.n_destination)
