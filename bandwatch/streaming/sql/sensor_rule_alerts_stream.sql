SELECT * FROM overridden_alerts SEMI JOIN closed_averages USING (sensor_id, window_start)
