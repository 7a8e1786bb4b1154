WITH once AS (
    SELECT *, count(*) - 1 AS copies FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT sensor_id,
       CASE WHEN count(reading_id) = 0 THEN 'silent'
            WHEN count(sensors.sensor_id) = 0 THEN 'unregistered'
            ELSE 'reporting' END AS status,
       count(reading_id) AS n_readings, coalesce(sum(copies), 0)::BIGINT AS n_copies,
       count(reading_id) FILTER (event_us IS NULL) AS n_untimed,
       count(reading_id) FILTER (temperature IS NULL OR humidity IS NULL) AS n_incomplete,
       make_timestamp(max(arrival_us)) AS last_arrival,
       median((arrival_us - event_us) / 1000000) AS median_lag_seconds
FROM once FULL JOIN sensors USING (sensor_id)
GROUP BY sensor_id
