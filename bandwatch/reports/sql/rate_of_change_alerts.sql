SELECT sensor_id, later.window_start, measure,
       earlier.mean_value AS mean_before, later.mean_value AS mean_now,
       CASE WHEN mean_now > mean_before THEN 'rise' ELSE 'fall' END AS direction
FROM measure_averages AS later JOIN measure_averages AS earlier USING (sensor_id, measure)
WHERE earlier.start_s = later.start_s - 60
  AND abs(later.total * earlier.n - earlier.total * later.n)
      > later.n * earlier.n * CASE measure WHEN 'temperature' THEN 3 ELSE 8 END
