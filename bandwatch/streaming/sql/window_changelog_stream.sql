SELECT make_timestamp(run_s * 1000000) AS run_hour,
       make_timestamp(start_s * 1000000) AS window_start,
       sensor_id,
       sum(sum(temperature)) OVER so_far / sum(count(temperature)) OVER so_far AS t_avg,
       sum(sum(humidity)) OVER so_far / sum(count(humidity)) OVER so_far AS h_avg,
       (sum(count(*)) OVER so_far)::BIGINT AS n_readings
FROM taken_hourly
GROUP BY run_s, start_s, sensor_id
WINDOW so_far AS (PARTITION BY start_s, sensor_id ORDER BY run_s)
