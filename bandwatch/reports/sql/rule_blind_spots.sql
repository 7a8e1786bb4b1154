WITH bands AS (
    SELECT 'temperature' AS measure, temperature_min AS low, temperature_max AS high
    FROM alert_rules
    UNION ALL
    SELECT 'humidity', humidity_min, humidity_max FROM alert_rules
)
SELECT sensor_id, window_start, measure, mean_value,
       CASE WHEN bool_or(mean_value IN (low, high)) THEN 'on_bound'
            WHEN mean_value < min(low) OR mean_value > max(high) THEN 'beyond' END AS kind
FROM measure_averages JOIN bands USING (measure)
WHERE low < high
GROUP BY sensor_id, window_start, measure, mean_value
HAVING kind IS NOT NULL AND NOT bool_or(low < mean_value AND mean_value < high)
