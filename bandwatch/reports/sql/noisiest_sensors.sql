WITH counts AS (
    SELECT window_start::DATE AS alert_date, code, sensor_id, count(*) AS n_alerts
    FROM alerts
    GROUP BY ALL
)
SELECT alert_date, code,
       (row_number() OVER (daily ORDER BY n_alerts DESC, sensor_id))::INT AS place,
       sensor_id, building_id, n_alerts, n_alerts / sum(n_alerts) OVER daily AS alert_share
FROM counts LEFT JOIN sensors USING (sensor_id)
WINDOW daily AS (PARTITION BY alert_date, code)
QUALIFY place <= 10
