WITH links AS (
    SELECT sensor_id, neighbor_id FROM sensor_links
    UNION
    SELECT neighbor_id, sensor_id FROM sensor_links
)
SELECT own.sensor_id, own.window_start, own.code, count(DISTINCT neighbor_id) AS n_neighbors
FROM closed_alerts AS own
JOIN links ON links.sensor_id = own.sensor_id AND neighbor_id <> own.sensor_id
JOIN closed_alerts AS other
  ON other.sensor_id = neighbor_id AND other.code = own.code
 AND abs(other.start_s - own.start_s) <= 30
GROUP BY ALL
