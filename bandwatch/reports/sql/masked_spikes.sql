SELECT DISTINCT reading_id, code, sensor_id, make_timestamp(event_us) AS event_time,
       temperature, humidity
FROM attributable AS reading
JOIN alert_rules AS breached
  ON temperature_min < temperature AND temperature < temperature_max
  OR humidity_min < humidity AND humidity < humidity_max
WHERE code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM alerts
    WHERE alerts.sensor_id = reading.sensor_id AND alerts.code = breached.code
      AND alerts.start_s IN (reading.pane_s - 30, reading.pane_s)
)
