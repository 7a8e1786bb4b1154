WITH hits AS (
    SELECT sensor_id, start_s, window_start, code,
           count(*) FILTER (temperature_min < t_avg AND t_avg < temperature_max) > 0
               AS temperature_hit,
           count(*) FILTER (humidity_min < h_avg AND h_avg < humidity_max) > 0 AS humidity_hit
    FROM matches
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, window_start, code, temperature_hit, humidity_hit, count(*) AS n_readings,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM alert_rules
           WHERE alert_rules.code = hits.code
             AND (temperature_min < temperature AND temperature < temperature_max
                  OR humidity_min < humidity AND humidity < humidity_max)
       )) AS n_in_band,
       min(temperature) AS t_min, max(temperature) AS t_max,
       min(humidity) AS h_min, max(humidity) AS h_max
FROM hits JOIN windowed USING (sensor_id, start_s)
GROUP BY sensor_id, window_start, code, temperature_hit, humidity_hit
