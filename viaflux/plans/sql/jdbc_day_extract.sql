-- One day's filtered transits above cursor 0, in transit-time order.
SELECT indice, n_mensaxe_c, n_estacion_c, n_via_c, d_data_c, t_hora_c, sz_chave_c,
       n_orixen_x, n_destino_x, n_pago_x, n_obu_validez_in, n_obu_pago, n_obu_estacion,
       d_obu_data, t_obu_time, n_obu_via_entrada
FROM lane_messages
WHERE d_data_c = DATE '2026-03-23' AND indice > 0 AND n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
ORDER BY t_hora_c
