-- Daily quality counts over the raw rows.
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
distinct_rows AS (
    SELECT D_Date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw) GROUP BY D_Date
)
SELECT r.D_Date,
       count(*) AS transits,
       count(*) FILTER (WHERE Travel_Time_Second > 0) AS positive_travel,
       count(*) FILTER (WHERE Travel_Time_Second = 0) AS zero_travel,
       count(*) FILTER (WHERE Travel_Time_Second < 0) AS negative_travel,
       count(*) FILTER (WHERE N_Source IS NULL OR N_Destination IS NULL) AS null_route,
       count(*) FILTER (WHERE N_Message IS NULL) AS null_message,
       count(*) - any_value(d.n_distinct) AS repeated_rows
FROM raw r JOIN distinct_rows d ON d.D_Date IS NOT DISTINCT FROM r.D_Date
GROUP BY r.D_Date
