WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n FROM alerts
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM averages) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b USING (sensor_id, start_s)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
