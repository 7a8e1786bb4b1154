WITH points AS (
    SELECT sensor_id, measure, event_us, avg(observed) AS level
    FROM (
        SELECT *, unnest(['temperature', 'humidity']) AS measure,
               unnest([temperature, humidity]) AS observed
        FROM attributable
    )
    WHERE observed IS NOT NULL
    GROUP BY ALL
),
segments AS (
    SELECT *, lead(event_us) OVER in_order AS next_us, lead(level) OVER in_order AS next_level
    FROM points
    WINDOW in_order AS (PARTITION BY sensor_id, measure ORDER BY event_us)
)
SELECT sensor_id, measure, make_timestamp(grid_us) AS grid_time,
       CASE WHEN grid_us = event_us THEN level
            ELSE level + (next_level - level) * (grid_us - event_us) / (next_us - event_us)
       END AS grid_value,
       grid_us <> event_us AS interpolated
FROM (SELECT *, (event_us // 10000000 + unnest(range(7))) * 10000000 AS grid_us FROM segments)
WHERE grid_us = event_us
   OR event_us < grid_us AND grid_us < next_us AND next_us - event_us <= 60000000
