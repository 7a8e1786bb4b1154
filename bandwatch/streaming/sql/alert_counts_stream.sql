SELECT make_timestamp(floor(start_us / 600000000)::BIGINT * 600000000) AS period_start, code,
       count(*) AS n_records, count(DISTINCT record_value) AS n_distinct,
       make_timestamp(epoch_us(max(broker_time))) AS last_published
FROM published
WHERE start_us IS NOT NULL AND code IS NOT NULL
GROUP BY period_start, code
