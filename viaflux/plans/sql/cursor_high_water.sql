-- Next exclusive cursor and row count of each day's full extract.
SELECT d_data_c, max(indice) AS next_cursor, count(*) AS n_rows
FROM lane_messages
WHERE n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
GROUP BY d_data_c
