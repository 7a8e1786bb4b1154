WITH grid AS (
    SELECT sensor_id, code, windows.window_start, (fired.start_s IS NOT NULL)::INT AS hit
    FROM closed_averages AS windows
    JOIN (SELECT DISTINCT sensor_id, code FROM closed_alerts) USING (sensor_id)
    LEFT JOIN closed_alerts AS fired USING (sensor_id, code, window_start)
),
verdicts AS (
    SELECT sensor_id, code, window_start,
           CASE WHEN sum(hit) OVER (in_order ROWS 2 PRECEDING) = 3 THEN 'raised'
                WHEN hit + lag(hit) OVER in_order = 0 THEN 'cleared' END AS transition
    FROM grid
    WINDOW in_order AS (PARTITION BY sensor_id, code ORDER BY window_start)
)
SELECT *
FROM verdicts
WHERE transition IS NOT NULL
QUALIFY transition
     <> lag(transition, 1, 'cleared') OVER (PARTITION BY sensor_id, code ORDER BY window_start)
