WITH delays AS (
    SELECT unnest([0, 10, 30, 60, 300, 900, 3600]) AS delay_seconds
),
harmed AS (
    SELECT delay_seconds, sensor_id, start_s, min(overdue_s) >= delay_seconds AS lost,
           count(*) FILTER (overdue_s >= delay_seconds AND start_s < pane_s) AS first_missed
    FROM overdue, delays
    GROUP BY delay_seconds, sensor_id, start_s
    HAVING max(overdue_s) >= delay_seconds
)
SELECT delay_seconds, coalesce(sum(first_missed), 0)::BIGINT AS readings_hit,
       count(DISTINCT sensor_id) AS sensors_hit, count(start_s) AS windows_hit,
       count(*) FILTER (lost) AS windows_lost
FROM delays LEFT JOIN harmed USING (delay_seconds)
GROUP BY delay_seconds
