-- Every filtered source row landed once, with the start of the minute it was received in.
SELECT *, CAST(date_trunc('minute', ts_received) AS TIMESTAMP) AS poll_start
FROM lane_messages
WHERE n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
