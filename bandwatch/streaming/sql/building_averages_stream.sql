SELECT building_id, window_start, count(*) AS n_sensors,
       avg(t_avg) AS t_avg, avg(h_avg) AS h_avg, min(t_avg) AS t_low, max(t_avg) AS t_high
FROM closed_averages LEFT JOIN sensors USING (sensor_id)
GROUP BY building_id, window_start
