SELECT try(decode(record_key)) AS record_key, event_time, temperature, humidity, sensor_id
FROM decoded
QUALIFY decoded.record_key IS NULL
     OR row_number() OVER (PARTITION BY decoded.record_key, record_value) = 1
