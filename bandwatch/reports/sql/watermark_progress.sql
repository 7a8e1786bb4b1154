SELECT DISTINCT make_timestamp(slot_s * 1000000) AS slot_start,
       count(*) OVER (PARTITION BY slot_s) AS n_readings,
       make_timestamp((max(event_s) OVER so_far - 10) * 1000000) AS watermark,
       arg_min(sensor_id, recency) OVER so_far AS leading_sensor_id,
       slot_s + 30 - (max(event_s) OVER so_far - 10) AS lag_seconds
FROM (SELECT *, rank() OVER (ORDER BY event_us DESC, reading_id) AS recency FROM attributable)
WINDOW so_far AS (ORDER BY slot_s)
