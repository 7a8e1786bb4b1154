SELECT sensor_id, make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 900) * 1000000) AS window_end,
       count(*) AS n_readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM (SELECT *, pane_s - unnest(range(0, 900, 30)) AS start_s FROM attributable)
GROUP BY sensor_id, start_s
