-- Day and HH:mm bucket of every source row; seconds are dropped.
SELECT
    indice,
    strftime(d_data_c, '%Y-%m-%d') AS Date,
    substr(CASE WHEN t_hora_c IS NOT NULL THEN printf('%02d:%02d:%02d', (((t_hora_c) % 86400 + 86400) % 86400) // 3600, ((((t_hora_c) % 86400 + 86400) % 86400) % 3600) // 60, (((t_hora_c) % 86400 + 86400) % 86400) % 60) END, 1, 5) AS Time
FROM lane_messages
