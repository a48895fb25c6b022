-- Messages per station, day and whole minutes of delay, with the share of loadable ones that came by then.
WITH delays AS (
    SELECT n_estacion_c AS n_station, strftime(d_data_c, '%Y-%m-%d') AS d_date,
           CAST(floor(epoch(ts_received - (CAST(d_data_c AS TIMESTAMP) + to_seconds(((t_hora_c % 86400) + 86400) % 86400))) / 60) AS BIGINT) AS delay_minutes,
           coalesce(n_via_c < 20 AND n_avance_x = 0, false) AS loadable
    FROM lane_messages
),
counted AS (
    SELECT n_station, d_date, delay_minutes, count(*) AS messages, count(*) FILTER (loadable) AS loadable
    FROM delays GROUP BY ALL
)
SELECT n_station, d_date, delay_minutes, messages, loadable,
       CASE WHEN delay_minutes IS NOT NULL THEN (
           SELECT sum(c.loadable) FILTER (c.delay_minutes <= k.delay_minutes) / nullif(sum(c.loadable), 0)
           FROM counted c
           WHERE c.n_station IS NOT DISTINCT FROM k.n_station AND c.d_date IS NOT DISTINCT FROM k.d_date
             AND c.delay_minutes IS NOT NULL
       ) END AS share_within
FROM counted k
