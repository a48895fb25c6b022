-- One day's extract as headerless 15-field CSV lines.
WITH rows AS (
    SELECT n_mensaxe_c AS N_Message,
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
    WHERE d_data_c = DATE '2026-03-23' AND n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
)
SELECT CASE WHEN CAST(N_Message AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Message AS VARCHAR), ',') OR contains(CAST(N_Message AS VARCHAR), '"') THEN '"' || replace(CAST(N_Message AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Message AS VARCHAR) END || ',' || CASE WHEN CAST(N_Station AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Station AS VARCHAR), ',') OR contains(CAST(N_Station AS VARCHAR), '"') THEN '"' || replace(CAST(N_Station AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Station AS VARCHAR) END || ',' || CASE WHEN CAST(N_Lane AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Lane AS VARCHAR), ',') OR contains(CAST(N_Lane AS VARCHAR), '"') THEN '"' || replace(CAST(N_Lane AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Lane AS VARCHAR) END || ',' || CASE WHEN D_Date IS NULL THEN ''
             WHEN contains(D_Date, ',') OR contains(D_Date, '"') THEN '"' || replace(D_Date, '"', '""') || '"'
             ELSE D_Date END || ',' || CASE WHEN T_Time IS NULL THEN ''
             WHEN contains(T_Time, ',') OR contains(T_Time, '"') THEN '"' || replace(T_Time, '"', '""') || '"'
             ELSE T_Time END || ',' || CASE WHEN Sz_Key IS NULL THEN ''
             WHEN contains(Sz_Key, ',') OR contains(Sz_Key, '"') THEN '"' || replace(Sz_Key, '"', '""') || '"'
             ELSE Sz_Key END || ',' || CASE WHEN CAST(N_Source AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Source AS VARCHAR), ',') OR contains(CAST(N_Source AS VARCHAR), '"') THEN '"' || replace(CAST(N_Source AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Source AS VARCHAR) END || ',' || CASE WHEN CAST(N_Destination AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Destination AS VARCHAR), ',') OR contains(CAST(N_Destination AS VARCHAR), '"') THEN '"' || replace(CAST(N_Destination AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Destination AS VARCHAR) END || ',' || CASE WHEN CAST(N_Payment AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Payment AS VARCHAR), ',') OR contains(CAST(N_Payment AS VARCHAR), '"') THEN '"' || replace(CAST(N_Payment AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Payment AS VARCHAR) END || ',' || CASE WHEN CAST(N_Obu_Entry_Ok AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Obu_Entry_Ok AS VARCHAR), ',') OR contains(CAST(N_Obu_Entry_Ok AS VARCHAR), '"') THEN '"' || replace(CAST(N_Obu_Entry_Ok AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Obu_Entry_Ok AS VARCHAR) END || ',' || CASE WHEN CAST(N_Obu_Payment AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Obu_Payment AS VARCHAR), ',') OR contains(CAST(N_Obu_Payment AS VARCHAR), '"') THEN '"' || replace(CAST(N_Obu_Payment AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Obu_Payment AS VARCHAR) END || ',' || CASE WHEN CAST(N_Obu_Entry_Station AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Obu_Entry_Station AS VARCHAR), ',') OR contains(CAST(N_Obu_Entry_Station AS VARCHAR), '"') THEN '"' || replace(CAST(N_Obu_Entry_Station AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Obu_Entry_Station AS VARCHAR) END || ',' || CASE WHEN D_Obu_Entry_Date IS NULL THEN ''
             WHEN contains(D_Obu_Entry_Date, ',') OR contains(D_Obu_Entry_Date, '"') THEN '"' || replace(D_Obu_Entry_Date, '"', '""') || '"'
             ELSE D_Obu_Entry_Date END || ',' || CASE WHEN T_Obu_Entry_Time IS NULL THEN ''
             WHEN contains(T_Obu_Entry_Time, ',') OR contains(T_Obu_Entry_Time, '"') THEN '"' || replace(T_Obu_Entry_Time, '"', '""') || '"'
             ELSE T_Obu_Entry_Time END || ',' || CASE WHEN CAST(N_Obu_Entry_Lane AS VARCHAR) IS NULL THEN ''
             WHEN contains(CAST(N_Obu_Entry_Lane AS VARCHAR), ',') OR contains(CAST(N_Obu_Entry_Lane AS VARCHAR), '"') THEN '"' || replace(CAST(N_Obu_Entry_Lane AS VARCHAR), '"', '""') || '"'
             ELSE CAST(N_Obu_Entry_Lane AS VARCHAR) END AS line
FROM rows
