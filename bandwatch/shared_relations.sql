-- Relations that the statements in the sql folders share. The dialect is DuckDB's.
-- Columns ending in _us hold epoch microseconds, and those ending in _s epoch seconds.
WITH readings AS (
    SELECT reading_id, sensor_id, temperature, humidity,
           epoch_us(event_time) AS event_us,
           epoch_us(arrival_time) AS arrival_us,
           (event_us - (event_us % 1000000 + 1000000) % 1000000) // 1000000 AS event_s,
           (arrival_us - (arrival_us % 1000000 + 1000000) % 1000000) // 1000000 AS arrival_s,
           floor(event_s / 30)::BIGINT * 30 AS pane_s,
           floor(arrival_s / 30)::BIGINT * 30 AS slot_s
    FROM sensor_readings
),
attributable AS (
    SELECT * FROM readings WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL
),
windowed AS (
    SELECT *, unnest([pane_s - 30, pane_s]) AS start_s FROM attributable
),
averages AS (
    SELECT sensor_id, start_s, make_timestamp(start_s * 1000000) AS window_start,
           sum(temperature) AS t_sum, count(temperature) AS t_count, t_sum / t_count AS t_avg,
           sum(humidity) AS h_sum, count(humidity) AS h_count, h_sum / h_count AS h_avg
    FROM windowed
    GROUP BY sensor_id, start_s
),
measure_averages AS (
    SELECT sensor_id, start_s, window_start, 'temperature' AS measure,
           t_avg AS mean_value, t_sum AS total, t_count AS n
    FROM averages WHERE t_count > 0
    UNION ALL
    SELECT sensor_id, start_s, window_start, 'humidity', h_avg, h_sum, h_count
    FROM averages WHERE h_count > 0
),
matches AS (
    SELECT *
    FROM averages JOIN alert_rules
      ON temperature_min < t_avg AND t_avg < temperature_max
      OR humidity_min < h_avg AND h_avg < humidity_max
),
alerts AS (
    SELECT DISTINCT sensor_id, start_s, window_start, code, t_avg, h_avg
    FROM matches WHERE code IS NOT NULL
),

-- Alerts when a sensor's own rule, as of the window's start, overrides the shared ones.
overrides AS (
    SELECT *
    FROM averages JOIN rule_changes USING (sensor_id)
    WHERE code IS NOT NULL AND epoch_us(valid_from) <= start_s * 1000000
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY sensor_id, start_s, code ORDER BY valid_from DESC, change_id DESC
    ) = 1
),
overridden_alerts AS (
    SELECT sensor_id, window_start, code, change_id, t_avg, h_avg
    FROM overrides
    WHERE temperature_min < t_avg AND t_avg < temperature_max
       OR humidity_min < h_avg AND h_avg < humidity_max
    UNION ALL
    SELECT sensor_id, window_start, code, NULL, t_avg, h_avg
    FROM alerts ANTI JOIN overrides USING (sensor_id, start_s, code)
),

-- What a stream over the whole archive emits: windows that end after the epoch and have closed.
closed_averages AS (
    SELECT * FROM averages
    WHERE start_s + 60 > 0 AND start_s + 70 <= (SELECT max(event_s) FROM attributable)
),
closed_alerts AS (
    SELECT * FROM alerts SEMI JOIN closed_averages USING (sensor_id, start_s)
),

-- Readings in their windows, with how far the fleet was past the window's end when they arrived.
fleet_times AS (
    SELECT slot_s,
           max(max(event_s)) OVER (
               ORDER BY slot_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS fleet_s
    FROM attributable
    GROUP BY slot_s
),
overdue AS (
    SELECT *, coalesce(fleet_s - (start_s + 60), -1) AS overdue_s
    FROM windowed JOIN fleet_times USING (slot_s)
),

-- The raw readings topic.
reading_objects AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS payload
    FROM (SELECT *, try_cast(try(decode(record_value)) AS JSON) AS document FROM reading_records)
),
decoded AS (
    SELECT *,
           try_cast(trunc(try_cast(payload ->> 'timestamp' AS DOUBLE)) AS BIGINT) AS stated_s,
           CASE WHEN stated_s BETWEEN -62135596800 AND 253402300799 THEN stated_s END AS event_s,
           make_timestamp(event_s * 1000000) AS event_time,
           try_cast(regexp_extract(payload -> 'temperature', '^-?\d+$') AS INT) AS temperature,
           try_cast(regexp_extract(payload -> 'humidity', '^-?\d+$') AS INT) AS humidity,
           try_cast(regexp_extract(payload -> 'number_of_sensors', '^-?\d+$') AS INT) AS sensor_id
    FROM reading_objects
),
topic_windowed AS (
    SELECT *, floor(event_s / 30)::BIGINT * 30 - unnest([30, 0]) AS start_s
    FROM decoded WHERE event_s IS NOT NULL
),
topic_averages AS (
    SELECT start_s,
           make_timestamp(start_s * 1000000) AS window_start,
           make_timestamp((start_s + 60) * 1000000) AS window_end,
           sensor_id,
           sum(temperature) / count(temperature) AS t_avg,
           sum(humidity) / count(humidity) AS h_avg,
           start_s + 60 > 0 AND start_s + 70 <= (SELECT max(event_s) FROM decoded) AS is_closed
    FROM topic_windowed
    GROUP BY start_s, sensor_id
),
topic_matches AS (
    SELECT *
    FROM topic_averages JOIN alert_rules
      ON temperature_min < t_avg AND t_avg < temperature_max
      OR humidity_min < h_avg AND h_avg < humidity_max
),

-- Hourly runs over the readings topic, and the readings that each window takes in them.
hourly_runs AS (
    SELECT floor(epoch(broker_time) / 3600)::BIGINT * 3600 AS run_s,
           greatest(max(max(event_s)) OVER (
               ORDER BY run_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 10, 0) AS watermark_before_s,
           greatest(max(max(event_s)) OVER (ORDER BY run_s) - 10, 0) AS watermark_after_s
    FROM decoded
    GROUP BY run_s
),
taken_hourly AS (
    SELECT *
    FROM topic_windowed
    JOIN hourly_runs ON run_s = floor(epoch(broker_time) / 3600)::BIGINT * 3600
    WHERE start_s + 60 > watermark_before_s
),

-- The raw alerts topic.
alert_objects AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS payload
    FROM (SELECT *, try_cast(try(decode(record_value)) AS JSON) AS document FROM alert_records)
),
published AS (
    SELECT *,
           epoch_us(try_cast(regexp_extract(
               payload ->> '$.window.start', '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$'
           ) AS TIMESTAMPTZ)) AS start_us,
           epoch_us(try_cast(regexp_extract(
               payload ->> '$.window.end', '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$'
           ) AS TIMESTAMPTZ)) AS end_us,
           try_cast((payload -> 't_avg')::VARCHAR AS DOUBLE) AS t_avg,
           try_cast((payload -> 'h_avg')::VARCHAR AS DOUBLE) AS h_avg,
           try_cast(regexp_extract(payload -> 'code', '^-?\d+$') AS INT) AS code,
           CASE WHEN json_type(payload, 'message') = 'VARCHAR'
                THEN payload ->> 'message' END AS message
    FROM alert_objects
),

-- The editions of the rule file.
edition_rows AS (
    SELECT file_id, [
               [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
                FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)]
               FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF trim(line) <> ''
           ] AS lines
    FROM rule_files
),
edition_cells AS (
    SELECT file_id, [
               cells[list_position(header, name)]
               FOR name IN ['id', 'code', 'message', 'humidity_min', 'humidity_max',
                            'temperature_min', 'temperature_max']
           ] AS cell
    FROM (SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS cells FROM edition_rows)
),
edition_rules AS (
    SELECT file_id,
           [trim(bound) FOR bound IN cell[4:] IF trim(bound) <> ''] AS stated_bounds,
           [try_cast(regexp_extract(bound, '^[ +\-.\deE]+$') AS DOUBLE) FOR bound IN cell[4:]]
               AS bounds,
           try_cast(regexp_extract(trim(cell[1]), '^[+-]?\d+$') AS BIGINT) AS rule_id,
           bounds[1] AS humidity_min, bounds[2] AS humidity_max,
           bounds[3] AS temperature_min, bounds[4] AS temperature_max,
           try_cast(regexp_extract(trim(cell[2]), '^[+-]?\d+$') AS INT) AS code,
           cell[3] AS message
    FROM edition_cells
)
