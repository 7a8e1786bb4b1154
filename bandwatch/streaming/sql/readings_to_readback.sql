WITH sent AS (
    SELECT try_cast(sensor_id AS INT) AS sensor_id, event_us // 1000000 AS sent_s,
           temperature, humidity
    FROM readings
    WHERE event_us IS NOT NULL
),
means AS (
    SELECT start_s, sum(temperature) / count(temperature) AS t_avg,
           sum(humidity) / count(humidity) AS h_avg
    FROM (SELECT *, floor(sent_s / 30)::BIGINT * 30 - unnest([30, 0]) AS start_s FROM sent)
    WHERE start_s + 60 > 0 AND start_s + 70 <= (SELECT max(sent_s) FROM sent)
    GROUP BY start_s, sensor_id
)
SELECT make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 60) * 1000000) AS window_end,
       t_avg, h_avg, code, message
FROM means JOIN alert_rules
  ON temperature_min < t_avg AND t_avg < temperature_max
  OR humidity_min < h_avg AND h_avg < humidity_max
