WITH marked AS (
    SELECT *, event_s - lag(event_s) OVER (PARTITION BY sensor_id ORDER BY event_s) AS pause_s
    FROM attributable
    WHERE event_s >= 0
),
numbered AS (
    SELECT *, count(*) FILTER (pause_s > 30) OVER (PARTITION BY sensor_id ORDER BY event_s) AS run
    FROM marked
)
SELECT sensor_id, make_timestamp(min(event_s) * 1000000) AS run_start,
       make_timestamp(max(event_s) * 1000000) AS run_end,
       count(*) AS n_readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM numbered
GROUP BY sensor_id, run
HAVING max(event_s) + 40 <= (SELECT max(event_s) FROM attributable)
