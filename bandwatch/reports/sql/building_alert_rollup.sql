WITH placed AS (
    SELECT averages.window_start::DATE AS report_date, sensor_id, building_id, room_id, alerting
    FROM averages
    LEFT JOIN (SELECT DISTINCT sensor_id, start_s, true AS alerting FROM alerts)
        USING (sensor_id, start_s)
    LEFT JOIN sensors USING (sensor_id)
)
SELECT report_date,
       CASE grouping(building_id, room_id) WHEN 0 THEN 'room' WHEN 1 THEN 'building' ELSE 'all' END
           AS grain,
       building_id, room_id, count(DISTINCT sensor_id) AS n_sensors, count(*) AS n_windows,
       count(alerting) AS n_alerting, count(alerting) / count(*) AS alerting_share
FROM placed
GROUP BY report_date, ROLLUP (building_id, room_id)
