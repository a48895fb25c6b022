-- Every source row as a raw row: names by position, dates and times as text.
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
        n_obu_via_entrada AS N_Obu_Entry_Lane
FROM lane_messages
