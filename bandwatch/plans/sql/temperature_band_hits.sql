SELECT sensor_id, window_start, code, temperature_min, t_avg, temperature_max
FROM topic_averages JOIN alert_rules ON temperature_min < t_avg AND t_avg < temperature_max
