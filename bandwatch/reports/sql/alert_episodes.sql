WITH marked AS (
    SELECT *, start_s - lag(start_s) OVER (PARTITION BY sensor_id, code ORDER BY start_s) AS step_s
    FROM alerts
),
numbered AS (
    SELECT *, count(*) FILTER (step_s > 60) OVER (
               PARTITION BY sensor_id, code ORDER BY start_s
           ) AS episode
    FROM marked
)
SELECT sensor_id, code, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 60 SECONDS AS episode_end, count(*) AS n_alerts,
       min(t_avg) AS t_low, max(t_avg) AS t_high, min(h_avg) AS h_low, max(h_avg) AS h_high
FROM numbered
GROUP BY sensor_id, code, episode
