SELECT origin, topic, partition_id,
       date_trunc('minute', make_timestamp(epoch_us(broker_time))) AS minute_start,
       count(*) AS n_records,
       sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0))::BIGINT
           AS n_bytes,
       coalesce(max(octet_length(record_value)), 0) AS max_value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY origin, topic, minute_start) AS partition_share
FROM (
    SELECT 'reading_records' AS origin, * FROM reading_records
    UNION ALL BY NAME
    SELECT 'alert_records' AS origin, * FROM alert_records
)
GROUP BY origin, topic, partition_id, minute_start
