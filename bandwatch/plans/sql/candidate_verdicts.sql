SELECT sensor_id, window_start, rule_id, code,
       (temperature_min < t_avg AND t_avg < temperature_max
        OR humidity_min < h_avg AND h_avg < humidity_max) IS TRUE AS fires
FROM topic_averages, alert_rules
