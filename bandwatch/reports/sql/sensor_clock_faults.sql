WITH slots AS (
    SELECT sensor_id, slot_s, max(event_us - arrival_us) AS lead_us, count(*) AS n,
           min(arrival_us) AS first_us, max(arrival_us) AS last_us,
           abs(lead_us) > 10000000 AS is_off
    FROM attributable
    GROUP BY sensor_id, slot_s
),
marked AS (
    SELECT *, lag(is_off) OVER earlier AND abs(lead_us - lag(lead_us) OVER earlier) <= 2000000
                  AS continues
    FROM slots
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY slot_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY sensor_id ORDER BY slot_s) AS fault
    FROM marked
)
SELECT sensor_id,
       make_timestamp(min(first_us)) AS first_arrival, make_timestamp(max(last_us)) AS last_arrival,
       sum(n)::BIGINT AS n_readings, max(lead_us) / 1e6 AS offset_seconds
FROM numbered
WHERE is_off
GROUP BY sensor_id, fault
HAVING count(*) >= 3
