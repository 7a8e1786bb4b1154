SELECT rule_id, code, count(start_s) AS n_windows, count(DISTINCT sensor_id) AS n_sensors,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM (
    SELECT DISTINCT rule_id, code, sensor_id, start_s, window_start
    FROM alert_rules LEFT JOIN averages
      ON temperature_min < t_avg AND t_avg < temperature_max
      OR humidity_min < h_avg AND h_avg < humidity_max
)
GROUP BY rule_id, code
