WITH complete AS (
    SELECT DISTINCT *, make_timestamp(event_us) AS event_time
    FROM attributable
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
),
models AS (
    SELECT sensor_id, avg(temperature) AS t_mean, avg(humidity) AS h_mean,
           stddev_pop(temperature) AS t_stddev, stddev_pop(humidity) AS h_stddev,
           corr(temperature, humidity) AS r
    FROM complete
    WHERE event_time < TIMESTAMP '2025-10-26'
    GROUP BY sensor_id
    HAVING count(*) >= 30 AND t_stddev > 0 AND h_stddev > 0 AND r * r < 0.99
),
standardised AS (
    SELECT *, (temperature - t_mean) / t_stddev AS t, (humidity - h_mean) / h_stddev AS h
    FROM complete JOIN models USING (sensor_id)
    WHERE event_time >= TIMESTAMP '2025-10-26'
)
SELECT reading_id, sensor_id, event_time, (t * t - 2 * r * t * h + h * h) / (1 - r * r) AS score,
       score > 13.8 AS anomalous
FROM standardised
