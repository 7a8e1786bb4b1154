WITH shapes(size_seconds, slide_seconds) AS (
    VALUES (30, 30), (60, 30), (60, 60), (300, 60), (900, 300)
),
shaped AS (
    SELECT size_seconds, slide_seconds, sensor_id, slide_number,
           sum(temperature) / count(temperature) AS t_avg, sum(humidity) / count(humidity) AS h_avg
    FROM (
        SELECT *, floor(event_s / slide_seconds) - unnest(range(size_seconds // slide_seconds))
                   AS slide_number
        FROM attributable, shapes
    )
    GROUP BY ALL
),
fired AS (
    SELECT DISTINCT size_seconds, slide_seconds, code, sensor_id, slide_number
    FROM shaped JOIN alert_rules
      ON temperature_min < t_avg AND t_avg < temperature_max
      OR humidity_min < h_avg AND h_avg < humidity_max
),
wanted AS (
    SELECT DISTINCT size_seconds, slide_seconds, code FROM shapes, alert_rules WHERE code IS NOT NULL
)
SELECT size_seconds, slide_seconds, code, coalesce(any_value(n), 0) AS n_windows,
       count(sensor_id) AS n_alerts, count(DISTINCT sensor_id) AS n_sensors
FROM wanted
LEFT JOIN (SELECT size_seconds, slide_seconds, count(*) AS n FROM shaped GROUP BY ALL)
    USING (size_seconds, slide_seconds)
LEFT JOIN fired USING (size_seconds, slide_seconds, code)
GROUP BY size_seconds, slide_seconds, code
