WITH days AS (
    SELECT floor(arrival_s / 86400)::BIGINT * 86400 AS run_s, max(event_s) - 10 AS reached_s
    FROM attributable
    GROUP BY ALL
),
runs AS (
    SELECT run_s,
           greatest(max(reached_s) OVER (
               ORDER BY run_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS before_s,
           greatest(max(reached_s) OVER (ORDER BY run_s), 0) AS after_s,
           (SELECT file_id FROM rule_files WHERE epoch_us(effective_from) <= run_s * 1000000
            ORDER BY effective_from DESC, file_id DESC LIMIT 1) AS file_id
    FROM days
),
means AS (
    SELECT sensor_id, start_s, sum(temperature) / count(temperature) AS t_avg,
           sum(humidity) / count(humidity) AS h_avg
    FROM windowed JOIN runs ON run_s = floor(arrival_s / 86400)::BIGINT * 86400
    WHERE start_s + 60 > before_s
    GROUP BY ALL
)
SELECT make_timestamp(run_s * 1000000)::DATE AS run_date, file_id, sensor_id,
       make_timestamp(start_s * 1000000) AS window_start, t_avg, h_avg, code
FROM means
JOIN runs ON start_s + 60 > before_s AND start_s + 60 <= after_s
JOIN edition_rules USING (file_id)
WHERE temperature_min < t_avg AND t_avg < temperature_max
   OR humidity_min < h_avg AND h_avg < humidity_max
