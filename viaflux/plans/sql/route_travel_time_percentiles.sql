-- Median and 90th-percentile travel minutes of each catalog route by hour of day, without interpolation.
WITH srcs AS (SELECT name AS plaza, unnest(source).id AS n_source FROM toll_plazas),
dsts AS (SELECT name AS plaza, unnest(destination).id AS n_destination FROM toll_plazas),
catalog AS (SELECT DISTINCT plaza, n_source, n_destination FROM srcs JOIN dsts USING (plaza)),
travels AS (
    SELECT p.name AS plaza, n_orixen_x AS n_source, n_destino_x AS n_destination,
           CAST((((t_hora_c % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour,
           date_diff('day', d_obu_data, d_data_c) * 86400
               + ((t_hora_c % 86400) + 86400) % 86400 - ((t_obu_time % 86400) + 86400) % 86400 AS travel
    FROM lane_messages m JOIN toll_plazas p ON m.n_estacion_c = p.n_station
    WHERE n_via_c < 20 AND n_avance_x = 0 AND n_obu_pago IS DISTINCT FROM 0 AND n_obu_validez_in = 0
)
SELECT plaza, n_source, n_destination, hour, count(*) AS n_transits,
       list_sort(list(travel))[(count(*) + 1) // 2] / 60 AS p50_minutes,
       list_sort(list(travel))[(9 * count(*) + 9) // 10] / 60 AS p90_minutes
FROM travels JOIN catalog USING (plaza, n_source, n_destination)
WHERE travel > 0
GROUP BY plaza, n_source, n_destination, hour
