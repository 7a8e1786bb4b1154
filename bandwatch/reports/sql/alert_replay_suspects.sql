SELECT topic, partition_id, record_offset, row_number() OVER copies AS copy_number,
       first_value(partition_id) OVER copies AS first_partition_id,
       first_value(record_offset) OVER copies AS first_offset,
       epoch_us(broker_time) - first_value(epoch_us(broker_time)) OVER copies AS micros_after
FROM alert_records
WHERE record_value IS NOT NULL
WINDOW copies AS (
    PARTITION BY topic, record_value ORDER BY broker_time, partition_id, record_offset
)
QUALIFY copy_number > 1
