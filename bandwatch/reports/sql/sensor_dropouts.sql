WITH present AS (
    SELECT DISTINCT building_id, sensor_id, floor(event_s / 60) AS minute, true AS reported
    FROM attributable JOIN sensors USING (sensor_id)
),
roll_calls AS (
    SELECT building_id, sensor_id, reported
    FROM (SELECT DISTINCT building_id, minute FROM present)
    JOIN sensors USING (building_id)
    LEFT JOIN present USING (building_id, sensor_id, minute)
    WINDOW together AS (PARTITION BY building_id, minute)
    QUALIFY 2 * count(reported) OVER together > count(*) OVER together
)
SELECT sensor_id, building_id, count(*) AS minutes_due,
       count(*) - count(reported) AS minutes_missed, minutes_missed / minutes_due AS missed_share
FROM roll_calls
GROUP BY sensor_id, building_id
