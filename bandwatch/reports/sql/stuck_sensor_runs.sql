WITH marked AS (
    SELECT *, temperature = lag(temperature) OVER in_order
              AND humidity = lag(humidity) OVER in_order
              AND event_us - lag(event_us) OVER in_order <= 60000000 AS continues
    FROM (SELECT DISTINCT * FROM attributable WHERE temperature IS NOT NULL AND humidity IS NOT NULL)
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_us, reading_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (
               PARTITION BY sensor_id ORDER BY event_us, reading_id
           ) AS stretch
    FROM marked
)
SELECT sensor_id, arg_min(reading_id, (event_us, reading_id)) AS first_reading_id,
       make_timestamp(min(event_us)) AS first_time, make_timestamp(max(event_us)) AS last_time,
       count(*) AS n_readings, temperature, humidity
FROM numbered
GROUP BY sensor_id, stretch, temperature, humidity
HAVING count(*) >= 10
