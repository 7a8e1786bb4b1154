WITH under_edition AS (
    SELECT DISTINCT file_id, code, sensor_id, start_s, true AS in_edition
    FROM averages JOIN edition_rules
      ON temperature_min < t_avg AND t_avg < temperature_max
      OR humidity_min < h_avg AND h_avg < humidity_max
    WHERE code IS NOT NULL
),
under_current AS (
    SELECT file_id, code, sensor_id, start_s, true AS in_current FROM alerts, rule_files
)
SELECT file_id, code, count(*) FILTER (in_edition AND in_current) AS n_kept,
       count(*) FILTER (in_current IS NULL) AS n_gained,
       count(*) FILTER (in_edition IS NULL) AS n_lost
FROM under_edition FULL JOIN under_current USING (file_id, code, sensor_id, start_s)
GROUP BY file_id, code
