SELECT origin, topic, partition_id,
       lag(record_offset) OVER in_order + 1 AS first_missing, record_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing,
       make_timestamp(epoch_us(lag(broker_time) OVER in_order)) AS time_before,
       make_timestamp(epoch_us(broker_time)) AS time_after
FROM (
    SELECT 'reading_records' AS origin, * FROM reading_records
    UNION ALL BY NAME
    SELECT 'alert_records' AS origin, * FROM alert_records
)
WINDOW in_order AS (PARTITION BY origin, topic, partition_id ORDER BY record_offset)
QUALIFY n_missing > 0
