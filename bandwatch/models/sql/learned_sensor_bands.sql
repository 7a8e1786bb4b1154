WITH bands AS (
    SELECT sensor_id, measure, count(*) AS n_train, list_sort(list(mean_value)) AS sorted,
           sorted[(n_train * 5 + 99) // 100] AS band_low,
           sorted[(n_train * 95 + 99) // 100] AS band_high
    FROM measure_averages
    WHERE window_start <= TIMESTAMP '2025-10-25 23:59:00'
    GROUP BY sensor_id, measure
    HAVING n_train >= 10
)
SELECT sensor_id, measure, n_train, band_low, band_high, count(mean_value) AS n_test,
       count(*) FILTER (mean_value < band_low) AS n_below,
       count(*) FILTER (mean_value > band_high) AS n_above
FROM bands
LEFT JOIN (SELECT * FROM measure_averages WHERE window_start >= TIMESTAMP '2025-10-26')
    USING (sensor_id, measure)
GROUP BY sensor_id, measure, n_train, band_low, band_high
