SELECT window_start, window_end, sensor_id
FROM topic_averages
WHERE start_s + 60 > 0 AND NOT is_closed
