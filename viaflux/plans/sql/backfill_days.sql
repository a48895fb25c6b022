-- aggr rows of every day from 2026-03-02 up to (not including) 2026-04-13.
WITH raw AS (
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
    FROM lane_messages
    WHERE n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
),
rolled AS (
    SELECT
        N_Source AS Source,
        N_Destination AS Destination,
        D_Date AS Date,
        substr(T_Time, 1, 5) AS Time,
        count(N_Message) AS AHT,
        coalesce(min(CASE WHEN Travel_Time_Second > 0 THEN Travel_Time_Second END), 0) AS Travel_Time
    FROM raw
    WHERE D_Date IS NOT NULL AND T_Time IS NOT NULL AND N_Source IS NOT NULL AND N_Destination IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM rolled WHERE Date >= '2026-03-02' AND Date < '2026-04-13'
