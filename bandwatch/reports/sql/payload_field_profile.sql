SELECT field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN field.type = 'DOUBLE' AND field.value::VARCHAR SIMILAR TO '-?\d+' THEN 'integer'
            WHEN field.type = 'DOUBLE' THEN 'decimal'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type,
       count(*) AS n_records,
       make_timestamp(epoch_us(min(broker_time))) AS first_seen,
       make_timestamp(epoch_us(max(broker_time))) AS last_seen,
       field.key IN ('timestamp', 'temperature', 'humidity', 'number_of_sensors') AS in_schema
FROM reading_objects, json_each(payload) AS field
GROUP BY ALL
