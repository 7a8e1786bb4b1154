SELECT topic, partition_id, record_offset, event_time,
       make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 60) * 1000000) AS window_end
FROM topic_windowed
