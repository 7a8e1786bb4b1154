SELECT sensor_id, count(*) AS n_readings,
       count(*) FILTER (overdue_s < 10) AS n_complete,
       count(*) FILTER (overdue_s BETWEEN 10 AND 39) AS n_partly_dropped,
       count(*) FILTER (overdue_s >= 40) AS n_dropped
FROM overdue
WHERE start_s < pane_s
GROUP BY sensor_id
