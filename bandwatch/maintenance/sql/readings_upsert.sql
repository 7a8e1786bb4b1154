SELECT sensor_id, make_timestamp(event_us) AS event_time, reading_id,
       make_timestamp(arrival_us) AS arrival_time, temperature, humidity
FROM attributable
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_us ORDER BY arrival_us DESC, reading_id DESC
) = 1
