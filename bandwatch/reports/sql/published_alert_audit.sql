SELECT code, EXISTS (SELECT 1 FROM alert_rules WHERE alert_rules.code = sent.code) AS code_known,
       count(*) AS n_alerts,
       count(*) FILTER (upheld) AS n_upheld, count(*) FILTER (NOT upheld) AS n_lapsed
FROM (
    SELECT code, EXISTS (
        SELECT 1 FROM alert_rules
        WHERE alert_rules.code = published.code
          AND (temperature_min < t_avg AND t_avg < temperature_max
               OR humidity_min < h_avg AND h_avg < humidity_max)
    ) AS upheld
    FROM published
    WHERE code IS NOT NULL
) AS sent
GROUP BY code
