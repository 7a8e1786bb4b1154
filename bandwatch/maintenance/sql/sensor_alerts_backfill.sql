WITH means AS (
    SELECT make_timestamp(start_s * 1000000) AS window_start,
           make_timestamp((start_s + 60) * 1000000) AS window_end,
           sensor_id, sum(temperature) / count(temperature) AS t_avg,
           sum(humidity) / count(humidity) AS h_avg
    FROM (SELECT *, unnest([pane_s - 30, pane_s]) AS start_s FROM readings)
    WHERE start_s IS NOT NULL
    GROUP BY start_s, sensor_id
)
SELECT window_start::DATE AS alert_date, means.*, code, message
FROM means JOIN alert_rules
  ON temperature_min < t_avg AND t_avg < temperature_max
  OR humidity_min < h_avg AND h_avg < humidity_max
