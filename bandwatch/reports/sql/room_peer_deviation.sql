WITH placed AS (
    SELECT * FROM averages JOIN sensors USING (sensor_id) WHERE room_id IS NOT NULL AND t_count > 0
),
rooms AS (
    SELECT room_id, start_s, count(*) AS n_sensors,
           list({total: t_sum, n: t_count} ORDER BY t_avg) AS means,
           means[(n_sensors + 1) // 2] AS low, means[n_sensors // 2 + 1] AS high
    FROM placed
    GROUP BY room_id, start_s
    HAVING n_sensors >= 3
),
medians AS (
    SELECT *, low.total * high.n + high.total * low.n AS top, 2 * low.n * high.n AS bottom FROM rooms
)
SELECT sensor_id, window_start, room_id, n_sensors, t_avg, top / bottom AS room_median
FROM placed JOIN medians USING (room_id, start_s)
WHERE abs(t_sum * bottom - top * t_count) > 3 * bottom * t_count
