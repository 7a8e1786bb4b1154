WITH seen AS (
    SELECT DISTINCT sensor_id, event_s FROM attributable WHERE event_s > 0
),
followed AS (
    SELECT *, lead(event_s) OVER (PARTITION BY sensor_id ORDER BY event_s) AS next_s FROM seen
)
SELECT sensor_id, make_timestamp(event_s * 1000000) AS last_seen,
       make_timestamp((event_s + 300) * 1000000) AS alarm_at,
       make_timestamp(next_s * 1000000) AS resumed_at
FROM followed
WHERE coalesce(next_s, (SELECT max(event_s) - 10 FROM seen)) > event_s + 300
