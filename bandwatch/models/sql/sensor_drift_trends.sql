WITH minutes AS (
    SELECT sensor_id, room_id, floor(event_s / 60) AS minute, avg(temperature) AS t_avg
    FROM attributable JOIN sensors USING (sensor_id)
    WHERE temperature IS NOT NULL
    GROUP BY ALL
),
points AS (
    SELECT own.sensor_id, minute, own.t_avg - avg(peer.t_avg) AS excess
    FROM minutes AS own JOIN minutes AS peer USING (room_id, minute)
    WHERE peer.sensor_id <> own.sensor_id
    GROUP BY own.sensor_id, minute, own.t_avg
),
fits AS (
    SELECT sensor_id, count(*) AS n_points, regr_slope(excess, minute) * 1440 AS slope
    FROM points
    GROUP BY sensor_id
    HAVING n_points >= 10 AND max(minute) - min(minute) >= 1440
)
SELECT sensor_id, n_points, CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS drift_per_day,
       abs(slope) > 1 AS drifting
FROM fits
