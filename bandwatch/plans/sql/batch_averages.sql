SELECT window_start, window_end, sensor_id, t_avg, h_avg
FROM topic_averages
