SELECT alert_rules.*, count(start_s) AS n_alerts
FROM alert_rules LEFT JOIN topic_averages
  ON temperature_min < t_avg AND t_avg < temperature_max
  OR humidity_min < h_avg AND h_avg < humidity_max
GROUP BY ALL
