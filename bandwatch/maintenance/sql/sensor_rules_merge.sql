SELECT sensor_id, code, change_id, make_timestamp(epoch_us(valid_from)) AS valid_from,
       humidity_min, humidity_max, temperature_min, temperature_max, message
FROM rule_changes
WHERE sensor_id IS NOT NULL AND code IS NOT NULL
QUALIFY NOT removed AND row_number() OVER (
    PARTITION BY sensor_id, code ORDER BY rule_changes.valid_from DESC, change_id DESC
) = 1
