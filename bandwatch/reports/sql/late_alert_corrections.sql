WITH live_averages AS (
    SELECT sensor_id, start_s, sum(temperature) / count(temperature) AS t_avg,
           sum(humidity) / count(humidity) AS h_avg
    FROM overdue
    WHERE overdue_s < 10
    GROUP BY ALL
),
live AS (
    SELECT DISTINCT sensor_id, start_s, code
    FROM live_averages JOIN alert_rules
      ON temperature_min < t_avg AND t_avg < temperature_max
      OR humidity_min < h_avg AND h_avg < humidity_max
    WHERE code IS NOT NULL
)
SELECT sensor_id, window_start, code, 'missed' AS correction
FROM alerts ANTI JOIN live USING (sensor_id, start_s, code)
UNION ALL
SELECT sensor_id, make_timestamp(start_s * 1000000), code, 'spurious'
FROM live ANTI JOIN alerts USING (sensor_id, start_s, code)
