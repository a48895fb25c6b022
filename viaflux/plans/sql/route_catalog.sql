-- Every source x destination pair of every plaza, with the main-route flag.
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
SELECT c.plaza, c.n_source, c.source_name, c.n_destination, c.destination_name,
       coalesce(c.n_source = p.main_source AND c.n_destination = p.main_destination, false) AS is_main
FROM catalog c JOIN toll_plazas p ON p.name = c.plaza
