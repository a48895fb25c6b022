-- Stored rollup history against a fresh rollup of all plazas' stations, day by day.
WITH praw AS (
    SELECT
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
    FROM lane_messages m WHERE m.n_estacion_c IN (SELECT n_station FROM toll_plazas) AND m.n_via_c < 20 AND m.n_avance_x = 0
),
prolled AS (
    SELECT N_Source AS Source, N_Destination AS Destination, D_Date AS Date,
           substr(T_Time, 1, 5) AS Time, count(N_Message) AS AHT,
           coalesce(min(CASE WHEN Travel_Time_Second > 0 THEN Travel_Time_Second END), 0) AS Travel_Time
    FROM praw
    WHERE D_Date IS NOT NULL AND T_Time IS NOT NULL AND N_Source IS NOT NULL AND N_Destination IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT n_source, n_destination, d_date, t_time, sum(aht) AS aht,
           coalesce(min(CASE WHEN travel_time > 0 THEN travel_time END), 0) AS travel_time
    FROM minute_rollups GROUP BY n_source, n_destination, d_date, t_time
),
compared AS (
    SELECT coalesce(k.d_date, f.Date) AS d_date, k.aht AS stored, f.AHT AS fresh, f.Date IS NOT NULL AS in_source,
           NOT coalesce(k.aht = f.AHT AND k.travel_time = f.Travel_Time, false) AS differs
    FROM kept k FULL JOIN prolled f
      ON k.d_date = f.Date AND k.t_time = f.Time AND k.n_source = f.Source AND k.n_destination = f.Destination
)
SELECT d_date, coalesce(sum(stored), 0) AS stored_vehicles, coalesce(sum(fresh), 0) AS source_vehicles,
       count(*) FILTER (differs) AS differing_keys,
       bool_or(in_source) AND count(*) FILTER (differs) > 0 AS reloaded
FROM compared GROUP BY d_date
