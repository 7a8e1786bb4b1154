SELECT sensor_id, window_start, code, humidity_min, h_avg, humidity_max
FROM topic_averages JOIN alert_rules ON humidity_min < h_avg AND h_avg < humidity_max
