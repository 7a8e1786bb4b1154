SELECT sensor_id, window_start, code, 'temperature' AS measure, t_avg AS mean_value
FROM topic_matches
WHERE temperature_min = temperature_max
UNION ALL
SELECT sensor_id, window_start, code, 'humidity', h_avg
FROM topic_matches
WHERE humidity_min = humidity_max
