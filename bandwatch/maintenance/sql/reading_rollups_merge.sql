SELECT grain, sensor_id,
       make_timestamp(floor(event_s / length_s)::BIGINT * length_s * 1000000) AS period_start,
       count(*) AS n_readings,
       avg(temperature) AS t_avg, min(temperature) AS t_min, max(temperature) AS t_max,
       avg(humidity) AS h_avg, min(humidity) AS h_min, max(humidity) AS h_max
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS length_s
    FROM attributable
)
GROUP BY grain, sensor_id, period_start
