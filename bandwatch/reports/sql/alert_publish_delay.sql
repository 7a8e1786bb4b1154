WITH hours AS (
    SELECT date_trunc('hour', make_timestamp(end_us)) AS hour_start, count(*) AS n_alerts,
           list_sort(list((epoch_us(broker_time) - end_us) / 1000000)) AS delays
    FROM published
    WHERE end_us IS NOT NULL
    GROUP BY hour_start
)
SELECT hour_start, n_alerts, delays[(n_alerts + 1) // 2] AS p50_seconds,
       delays[(n_alerts * 99 + 99) // 100] AS p99_seconds, delays[-1] AS max_seconds,
       len([delay FOR delay IN delays IF delay > 70]) AS n_overdue
FROM hours
