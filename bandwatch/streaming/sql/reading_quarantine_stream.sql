SELECT topic, partition_id, record_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
       CASE WHEN record_value IS NULL THEN 'no_value'
            WHEN payload IS NULL THEN 'not_object'
            WHEN event_s IS NULL THEN 'no_time'
            WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN temperature IS NULL AND humidity IS NULL THEN 'no_measure'
            WHEN (event_s - 10) * 1000000 > epoch_us(decoded.broker_time) THEN 'clock_ahead'
            WHEN humidity < 0 OR humidity > 100 THEN 'humidity_range'
       END AS reason
FROM decoded
WHERE reason IS NOT NULL
