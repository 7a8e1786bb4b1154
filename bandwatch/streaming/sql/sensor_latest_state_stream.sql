SELECT sensor_id, count(*) AS n_readings, make_timestamp(max(event_us)) AS last_event_time,
       arg_max(temperature, (event_us, reading_id)) AS temperature,
       make_timestamp(max(event_us) FILTER (temperature IS NOT NULL)) AS temperature_time,
       arg_max(humidity, (event_us, reading_id)) AS humidity,
       make_timestamp(max(event_us) FILTER (humidity IS NOT NULL)) AS humidity_time
FROM attributable
GROUP BY sensor_id
