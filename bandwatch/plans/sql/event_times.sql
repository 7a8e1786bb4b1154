SELECT topic, partition_id, record_offset, event_time,
       (payload ->> 'timestamp') IS NOT NULL AND event_time IS NULL AS time_refused
FROM decoded
