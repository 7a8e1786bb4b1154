SELECT topic, partition_id, record_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
       try(decode(record_key)) AS alert_key,
       make_timestamp(start_us) AS window_start, make_timestamp(end_us) AS window_end,
       t_avg, h_avg, code, message,
       start_us IS NOT NULL AND end_us IS NOT NULL AND code IS NOT NULL AS usable
FROM published
