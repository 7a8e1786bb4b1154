SELECT window_start, window_end, sensor_id, t_avg, h_avg, alert_rules.*
FROM topic_averages, alert_rules
