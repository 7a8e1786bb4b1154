SELECT file_id, rule_id, humidity_min, humidity_max, temperature_min, temperature_max, code, message,
       CASE WHEN bool_and([b FOR b IN stated_bounds IF NOT b SIMILAR TO '[+-]?\d+'] = []) OVER file
            THEN 'int'
            WHEN bool_and(len(stated_bounds) = list_count(bounds)) OVER file THEN 'double'
            ELSE 'string'
       END AS bounds_type
FROM edition_rules
WINDOW file AS (PARTITION BY file_id)
