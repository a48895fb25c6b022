-- Completed transits of station 6 on lanes below 20, all columns unchanged.
SELECT * FROM lane_messages WHERE n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0
