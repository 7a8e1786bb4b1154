WITH means AS (
    SELECT start_s, sensor_id, sum(temperature) / count(temperature) AS t_avg,
           sum(humidity) / count(humidity) AS h_avg
    FROM taken_hourly
    GROUP BY ALL
)
SELECT make_timestamp(run_s * 1000000) AS run_hour,
       make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 60) * 1000000) AS window_end,
       sensor_id, t_avg, h_avg, code, message
FROM means
JOIN hourly_runs ON start_s + 60 > watermark_before_s AND start_s + 60 <= watermark_after_s
JOIN alert_rules
  ON temperature_min < t_avg AND t_avg < temperature_max
  OR humidity_min < h_avg AND h_avg < humidity_max
