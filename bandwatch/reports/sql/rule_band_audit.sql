SELECT origin, origin_id, sensor_id, code,
       CASE WHEN temperature_min IS NULL OR temperature_max IS NULL THEN 'incomplete'
            WHEN temperature_min = temperature_max THEN 'off'
            WHEN temperature_min > temperature_max THEN 'reversed'
            ELSE 'live' END AS temperature_band,
       CASE WHEN humidity_min IS NULL OR humidity_max IS NULL THEN 'incomplete'
            WHEN humidity_min = humidity_max THEN 'off'
            WHEN humidity_min > humidity_max THEN 'reversed'
            ELSE 'live' END AS humidity_band,
       'live' IN (temperature_band, humidity_band) AS can_fire
FROM (
    SELECT 'shared' AS origin, rule_id AS origin_id, * FROM alert_rules
    UNION ALL BY NAME
    SELECT 'sensor' AS origin, change_id AS origin_id, * FROM rule_changes WHERE NOT removed
)
