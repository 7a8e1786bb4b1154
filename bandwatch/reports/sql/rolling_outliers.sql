WITH observations AS (
    SELECT reading_id, sensor_id, event_us, unnest(['temperature', 'humidity']) AS measure,
           unnest([temperature, humidity]) AS observed
    FROM (SELECT DISTINCT * FROM attributable)
),
histories AS (
    SELECT *, count(observed) OVER history AS n, sum(observed) OVER history AS total,
           n * sum(observed::HUGEINT * observed) OVER history - total * total AS spread
    FROM observations
    WINDOW history AS (
        PARTITION BY sensor_id, measure ORDER BY event_us
        RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
    )
)
SELECT reading_id, measure, sensor_id, make_timestamp(event_us) AS event_time, observed,
       n AS n_history, total / n AS history_mean, sqrt(spread) / n AS history_stddev
FROM histories
WHERE n >= 10 AND spread > 0 AND (n * observed - total) * (n * observed - total) > 16 * spread
