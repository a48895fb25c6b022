-- From source rows to each plaza's vehicles-per-hour series, through the plaza rollup.
WITH praw AS (
    SELECT
        p.name AS plaza,
        n_mensaxe_c AS N_Message,
        n_estacion_c AS N_Station,
        n_via_c AS N_Lane,
        strftime(d_data_c, '%Y-%m-%d') AS D_Date,
        CASE WHEN t_hora_c IS NOT NULL THEN printf('%02d:%02d:%02d', (((t_hora_c) % 86400 + 86400) % 86400) // 3600, ((((t_hora_c) % 86400 + 86400) % 86400) % 3600) // 60, (((t_hora_c) % 86400 + 86400) % 86400) % 60) END AS T_Time,
        sz_chave_c AS Sz_Key,
        n_orixen_x AS N_Source,
        n_destino_x AS N_Destination,
        n_pago_x AS N_Payment,
        n_obu_validez_in AS N_Obu_Entry_Ok,
        n_obu_pago AS N_Obu_Payment,
        n_obu_estacion AS N_Obu_Entry_Station,
        coalesce(strftime(d_obu_data, '%Y-%m-%d'), '0000-00-00') AS D_Obu_Entry_Date,
        CASE WHEN t_obu_time IS NOT NULL THEN printf('%02d:%02d:%02d', (((t_obu_time) % 86400 + 86400) % 86400) // 3600, ((((t_obu_time) % 86400 + 86400) % 86400) % 3600) // 60, (((t_obu_time) % 86400 + 86400) % 86400) % 60) END AS T_Obu_Entry_Time,
        n_obu_via_entrada AS N_Obu_Entry_Lane,
        CASE
            WHEN n_obu_pago IS DISTINCT FROM 0 AND coalesce(n_obu_validez_in = 0, false)
                 AND d_obu_data IS NOT NULL AND t_obu_time IS NOT NULL AND t_hora_c IS NOT NULL
            THEN date_diff('day', d_obu_data, d_data_c) * 86400 + (((t_hora_c) % 86400 + 86400) % 86400) - (((t_obu_time) % 86400 + 86400) % 86400)
            ELSE 0
        END AS Travel_Time_Second
    FROM lane_messages m JOIN toll_plazas p ON m.n_estacion_c = p.n_station
    WHERE m.n_via_c < 20 AND m.n_avance_x = 0
),
prolled AS (
    SELECT plaza, N_Source AS Source, N_Destination AS Destination, D_Date AS Date,
           substr(T_Time, 1, 5) AS Time, count(N_Message) AS AHT,
           coalesce(min(CASE WHEN Travel_Time_Second > 0 THEN Travel_Time_Second END), 0) AS Travel_Time
    FROM praw
    WHERE D_Date IS NOT NULL AND T_Time IS NOT NULL AND N_Source IS NOT NULL AND N_Destination IS NOT NULL
    GROUP BY ALL
),
srcs AS (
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
    SELECT c.plaza, r.Source AS n_source, r.Destination AS n_destination, r.Date AS d_date, r.Time AS t_time,
           r.AHT AS aht, r.Travel_Time AS travel_time,
           CAST(substr(r.Time, 1, 2) AS INTEGER) * 60 + CAST(substr(r.Time, 4, 2) AS INTEGER) AS minute_of_day
    FROM prolled r JOIN catalog c ON c.plaza = r.plaza AND c.n_source = r.Source AND c.n_destination = r.Destination
    WHERE r.Time > '00:10'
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
    FROM (SELECT unnest(generate_series(min(CAST(Date AS DATE)), max(CAST(Date AS DATE)), INTERVAL 1 DAY)) AS d
          FROM prolled)
),
grid AS (
    SELECT f.*, g.minute_of_day
    FROM (SELECT m.*, d.d_date FROM members m CROSS JOIN days d WHERE m.scope = 'total') f CROSS JOIN (SELECT unnest(range(11, 1440)) AS minute_of_day) g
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
SELECT plaza, d_date, t_time, vehicles_per_hour FROM series
