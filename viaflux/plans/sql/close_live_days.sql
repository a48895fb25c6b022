-- Rows and vehicles of each day as the live load published them, and after a clean reload.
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
    , date_trunc('minute', ts_received) AS poll FROM lane_messages
    WHERE n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
),
rows AS (
    SELECT poll, D_Date AS Date, substr(T_Time, 1, 5) AS Time, N_Source AS Source, N_Destination AS Destination,
           N_Message, Travel_Time_Second
    FROM raw WHERE D_Date IS NOT NULL AND T_Time IS NOT NULL
),
keys AS (
    SELECT Date, Time, min(poll) AS first_poll FROM rows GROUP BY Date, Time
),
later AS (
    SELECT Date, Time,
           list_sort(list(first_poll) OVER (ORDER BY Date DESC, Time DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS polls
    FROM keys
),
release AS (
    SELECT Date, Time, CASE WHEN len(polls) >= 5 THEN polls[5] END AS release_from FROM later
),
timed AS (
    SELECT r.*, CASE WHEN k.release_from IS NOT NULL THEN greatest(r.poll, k.release_from) END AS release_poll
    FROM rows r JOIN release k USING (Date, Time)
    WHERE r.Source IS NOT NULL AND r.Destination IS NOT NULL
),
published AS (
    SELECT release_poll AS poll_start, Source, Destination, Date, Time,
           count(N_Message) AS AHT,
           coalesce(min(CASE WHEN Travel_Time_Second > 0 THEN Travel_Time_Second END), 0) AS Travel_Time
    FROM timed GROUP BY ALL
),
live AS (
    SELECT Date, count(*) AS n_rows, sum(AHT) AS vehicles FROM published GROUP BY Date
),
closed AS (
    SELECT Date, count(*) AS n_rows, sum(AHT) AS vehicles
    FROM (SELECT Date, Time, Source, Destination, count(N_Message) AS AHT FROM rows
          WHERE Source IS NOT NULL AND Destination IS NOT NULL GROUP BY ALL)
    GROUP BY Date
)
SELECT D_Date, count(*) AS raw_rows,
       coalesce(any_value(live.n_rows), 0) AS live_rows, coalesce(any_value(live.vehicles), 0) AS live_vehicles,
       coalesce(any_value(closed.n_rows), 0) AS closed_rows, coalesce(any_value(closed.vehicles), 0) AS closed_vehicles
FROM raw LEFT JOIN live ON live.Date = D_Date LEFT JOIN closed ON closed.Date = D_Date
GROUP BY D_Date
