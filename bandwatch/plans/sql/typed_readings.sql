SELECT topic, partition_id, record_offset, event_time, temperature, humidity, sensor_id
FROM decoded
