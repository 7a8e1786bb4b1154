SELECT measure, threshold,
       count(*) FILTER (mean_value > threshold) AS windows_above,
       count(*) FILTER (mean_value < threshold) AS windows_below,
       count(DISTINCT sensor_id) FILTER (mean_value > threshold) AS sensors_above,
       count(DISTINCT sensor_id) FILTER (mean_value < threshold) AS sensors_below
FROM (SELECT unnest(['temperature', 'humidity']) AS measure, range::INT AS threshold FROM range(101))
LEFT JOIN measure_averages USING (measure)
GROUP BY measure, threshold
