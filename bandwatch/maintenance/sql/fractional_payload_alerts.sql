WITH widened AS (
    SELECT start_s,
           coalesce(sensor_id, try_cast(regexp_extract(payload -> 'sensor', '^-?\d+$') AS INT))
               AS sensor_id,
           [CASE WHEN abs(try_cast(number AS DOUBLE)) < 1e9
                 THEN try_cast(number AS DECIMAL(16, 6)) END
            FOR number IN [(payload -> 'temperature')::VARCHAR, (payload -> 'humidity')::VARCHAR]]
               AS measures
    FROM topic_windowed
),
sums AS (
    SELECT start_s, sensor_id, sum(measures[1]) AS t_sum, count(measures[1]) AS t_count,
           sum(measures[2]) AS h_sum, count(measures[2]) AS h_count
    FROM widened
    GROUP BY ALL
)
SELECT make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 60) * 1000000) AS window_end,
       sensor_id, t_sum::DOUBLE / t_count AS t_avg, h_sum::DOUBLE / h_count AS h_avg, code, message
FROM sums JOIN alert_rules
  ON temperature_min * t_count < t_sum AND t_sum < temperature_max * t_count
  OR humidity_min * h_count < h_sum AND h_sum < humidity_max * h_count
