SELECT topic, partition_id, record_offset, record_key, record_value,
       make_timestamp(epoch_us(broker_time)) AS broker_time, timestamp_type
FROM alert_records
