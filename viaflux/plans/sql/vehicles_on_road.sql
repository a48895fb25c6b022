-- Vehicles under way on each catalog route at every whole minute: one row per trip and minute, counted.
WITH srcs AS (SELECT name AS plaza, unnest(source).id AS n_source FROM toll_plazas),
dsts AS (SELECT name AS plaza, unnest(destination).id AS n_destination FROM toll_plazas),
catalog AS (SELECT DISTINCT plaza, n_source, n_destination FROM srcs JOIN dsts USING (plaza)),
travels AS (
    SELECT p.name AS plaza, n_orixen_x AS n_source, n_destino_x AS n_destination,
           date_diff('day', DATE '1970-01-01', d_data_c) * 86400 + ((t_hora_c % 86400) + 86400) % 86400 AS left_at, d_data_c,
           date_diff('day', d_obu_data, d_data_c) * 86400
               + ((t_hora_c % 86400) + 86400) % 86400 - ((t_obu_time % 86400) + 86400) % 86400 AS travel
    FROM lane_messages m JOIN toll_plazas p ON m.n_estacion_c = p.n_station
    WHERE n_via_c < 20 AND n_avance_x = 0 AND n_obu_pago IS DISTINCT FROM 0 AND n_obu_validez_in = 0
),
trips AS (
    SELECT plaza, n_source, n_destination, left_at - travel AS entered_at, left_at, min(d_data_c) OVER () AS first_day
    FROM travels JOIN catalog USING (plaza, n_source, n_destination)
    WHERE travel > 0
),
minutes AS (
    SELECT plaza, n_source, n_destination, first_day,
           unnest(range(CAST(ceil(entered_at / 60) AS BIGINT), CAST(ceil(left_at / 60) AS BIGINT))) AS minute
    FROM trips
)
SELECT plaza, n_source, n_destination, strftime(to_timestamp(minute * 60) AT TIME ZONE 'UTC', '%Y-%m-%d') AS d_date,
       strftime(to_timestamp(minute * 60) AT TIME ZONE 'UTC', '%H:%M') AS t_time, count(*) AS vehicles
FROM minutes
WHERE minute >= date_diff('day', DATE '1970-01-01', first_day) * 1440
GROUP BY plaza, n_source, n_destination, minute
