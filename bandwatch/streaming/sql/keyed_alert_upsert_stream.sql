SELECT concat_ws(':', sensor_id, start_s, code) AS alert_key,
       sensor_id, window_start, code, t_avg, h_avg, min(message) AS message
FROM matches SEMI JOIN closed_averages USING (sensor_id, start_s)
WHERE code IS NOT NULL
GROUP BY ALL
