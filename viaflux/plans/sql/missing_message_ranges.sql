-- Ranges of message numbers between 1 and the largest received that a lane's day lacks.
WITH received AS (
    SELECT DISTINCT n_estacion_c AS n_station, n_via_c AS n_lane, d_data_c AS d, n_mensaxe_c AS n
    FROM lane_messages WHERE n_mensaxe_c >= 1
),
expected AS (
    SELECT n_station, n_lane, d, unnest(range(1, max(n))) AS n FROM received GROUP BY n_station, n_lane, d
),
missing AS (
    SELECT e.*, e.n - row_number() OVER (PARTITION BY n_station, n_lane, d ORDER BY n) AS run
    FROM expected e
    WHERE NOT EXISTS (
        SELECT 1 FROM received r
        WHERE r.n = e.n AND r.n_station IS NOT DISTINCT FROM e.n_station
          AND r.n_lane IS NOT DISTINCT FROM e.n_lane AND r.d IS NOT DISTINCT FROM e.d
    )
)
SELECT n_station, n_lane, strftime(d, '%Y-%m-%d') AS d_date,
       min(n) AS first_missing, max(n) AS last_missing, count(*) AS n_missing
FROM missing GROUP BY n_station, n_lane, d, run
