WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, code ORDER BY start_s) AS n,
           1 + count(*) OVER (
               PARTITION BY sensor_id, code ORDER BY start_s
               RANGE BETWEEN UNBOUNDED PRECEDING AND 299 FOLLOWING
           ) AS first_after_wait
    FROM closed_alerts
),
notified AS (
    SELECT *, 0::BIGINT AS n_suppressed FROM numbered WHERE n = 1
    UNION ALL
    SELECT later.*, later.n - earlier.n - 1
    FROM notified AS earlier
    JOIN numbered AS later
      ON later.sensor_id = earlier.sensor_id AND later.code = earlier.code
     AND later.n = earlier.first_after_wait
)
SELECT sensor_id, code, window_start, n_suppressed FROM notified
