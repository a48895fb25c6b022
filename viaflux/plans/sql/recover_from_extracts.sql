-- Per landed file: its lines, the rejected ones, and the transits that the source lacks.
WITH cleaned AS (
    SELECT path, line_no, line,
           CASE WHEN ends_with(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS clean
    FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1
          FROM extract_lines)
),
fielded AS (
    SELECT *, string_split(clean, ',') AS f FROM cleaned
),
judged AS (
    SELECT *, CAST(len(f) AS INTEGER) AS n_fields,
           CASE
               WHEN clean = '' THEN 'empty'
               WHEN len(f) NOT IN (15, 16) THEN 'field_count'
               WHEN NOT (coalesce(f[1] = '' OR regexp_full_match(f[1], '-?[0-9]+'), true) AND coalesce(f[2] = '' OR regexp_full_match(f[2], '-?[0-9]+'), true) AND coalesce(f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+'), true) AND coalesce(f[7] = '' OR regexp_full_match(f[7], '-?[0-9]+'), true) AND coalesce(f[8] = '' OR regexp_full_match(f[8], '-?[0-9]+'), true) AND coalesce(f[9] = '' OR regexp_full_match(f[9], '-?[0-9]+'), true) AND coalesce(f[10] = '' OR regexp_full_match(f[10], '-?[0-9]+'), true) AND coalesce(f[11] = '' OR regexp_full_match(f[11], '-?[0-9]+'), true) AND coalesce(f[12] = '' OR regexp_full_match(f[12], '-?[0-9]+'), true) AND coalesce(f[15] = '' OR regexp_full_match(f[15], '-?[0-9]+'), true) AND coalesce(f[16] = '' OR regexp_full_match(f[16], '-?[0-9]+'), true)) THEN 'not_integer'
           END AS reason
    FROM fielded
),
good AS (
    SELECT path, line_no,
           CAST(nullif(f[1], '') AS BIGINT) AS N_Message,
           CAST(nullif(f[2], '') AS BIGINT) AS N_Station,
           CAST(nullif(f[3], '') AS BIGINT) AS N_Lane,
           nullif(f[4], '') AS D_Date,
           nullif(f[5], '') AS T_Time,
           nullif(f[6], '') AS Sz_Key,
           CAST(nullif(f[7], '') AS BIGINT) AS N_Source,
           CAST(nullif(f[8], '') AS BIGINT) AS N_Destination,
           CAST(nullif(f[9], '') AS BIGINT) AS N_Payment,
           CAST(nullif(f[10], '') AS BIGINT) AS N_Obu_Entry_Ok,
           CAST(nullif(f[11], '') AS BIGINT) AS N_Obu_Payment,
           CAST(nullif(f[12], '') AS BIGINT) AS N_Obu_Entry_Station,
           nullif(f[13], '') AS D_Obu_Entry_Date,
           nullif(f[14], '') AS T_Obu_Entry_Time,
           CAST(nullif(f[15], '') AS BIGINT) AS N_Obu_Entry_Lane,
           CAST(nullif(f[16], '') AS BIGINT) AS Travel_Time_Second
    FROM judged
    WHERE reason IS NULL
),
raw AS (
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
known AS (
    SELECT DISTINCT to_json([CAST(N_Message AS VARCHAR), CAST(N_Station AS VARCHAR), CAST(N_Lane AS VARCHAR), CAST(D_Date AS VARCHAR), CAST(T_Time AS VARCHAR), CAST(Sz_Key AS VARCHAR), CAST(N_Source AS VARCHAR), CAST(N_Destination AS VARCHAR), CAST(N_Payment AS VARCHAR), CAST(N_Obu_Entry_Ok AS VARCHAR), CAST(N_Obu_Payment AS VARCHAR), CAST(N_Obu_Entry_Station AS VARCHAR), CAST(D_Obu_Entry_Date AS VARCHAR), CAST(T_Obu_Entry_Time AS VARCHAR), CAST(N_Obu_Entry_Lane AS VARCHAR)]) AS transit FROM raw
),
found AS (
    SELECT transit, min(path) AS path
    FROM (SELECT path, to_json([CAST(N_Message AS VARCHAR),
                                CAST(N_Station AS VARCHAR),
                                CAST(N_Lane AS VARCHAR),
                                CAST(coalesce(strftime(try_strptime(CASE WHEN regexp_full_match(D_Date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN D_Date END, '%Y-%m-%d'), '%Y-%m-%d'), D_Date) AS VARCHAR),
                                CAST(coalesce(strftime(try_strptime(CASE WHEN regexp_full_match(T_Time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN T_Time END, '%H:%M:%S'), '%H:%M:%S'), T_Time) AS VARCHAR),
                                CAST(Sz_Key AS VARCHAR),
                                CAST(N_Source AS VARCHAR),
                                CAST(N_Destination AS VARCHAR),
                                CAST(N_Payment AS VARCHAR),
                                CAST(N_Obu_Entry_Ok AS VARCHAR),
                                CAST(N_Obu_Payment AS VARCHAR),
                                CAST(N_Obu_Entry_Station AS VARCHAR),
                                CAST(coalesce(strftime(try_strptime(CASE WHEN regexp_full_match(D_Obu_Entry_Date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN D_Obu_Entry_Date END, '%Y-%m-%d'), '%Y-%m-%d'), D_Obu_Entry_Date) AS VARCHAR),
                                CAST(coalesce(strftime(try_strptime(CASE WHEN regexp_full_match(T_Obu_Entry_Time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN T_Obu_Entry_Time END, '%H:%M:%S'), '%H:%M:%S'), T_Obu_Entry_Time) AS VARCHAR),
                                CAST(N_Obu_Entry_Lane AS VARCHAR)]) AS transit FROM good)
    GROUP BY transit
),
added AS (
    SELECT path, count(*) AS n FROM found ANTI JOIN known USING (transit) GROUP BY path
),
lines AS (
    SELECT path, count(*) AS n_lines, count(reason) AS rejected FROM judged GROUP BY path
)
SELECT path, n_lines, rejected, coalesce(n, 0) AS added, n_lines - rejected - coalesce(n, 0) AS known
FROM lines LEFT JOIN added USING (path)
