SELECT topic, partition_id, record_offset, try(decode(record_key)) AS record_key,
       make_timestamp(epoch_us(broker_time)) AS broker_time, timestamp_type,
       event_time, temperature, humidity, sensor_id
FROM decoded
