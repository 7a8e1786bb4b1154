SELECT 'readings' AS stage, count(*) AS n_rows FROM reading_records
UNION ALL
SELECT 'averages', count(*) FROM topic_averages WHERE start_s + 60 > 0
UNION ALL
SELECT 'candidates', count(*) * (SELECT count(*) FROM alert_rules)
FROM topic_averages WHERE is_closed
UNION ALL
SELECT unnest(['alerts', 'records']), count(*) FROM topic_matches WHERE is_closed
