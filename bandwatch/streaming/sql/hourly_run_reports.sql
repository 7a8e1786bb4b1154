SELECT make_timestamp(run_s * 1000000) AS run_hour,
       (SELECT count(*) FROM reading_records
        WHERE floor(epoch(broker_time) / 3600) * 3600 = run_s) AS n_records,
       (SELECT count(*) FROM decoded
        WHERE floor(epoch(broker_time) / 3600) * 3600 = run_s
          AND floor(event_s / 30) * 30 + 30 <= watermark_before_s) AS n_late_readings,
       (SELECT count(DISTINCT (start_s, sensor_id)) FROM topic_windowed
        WHERE floor(epoch(broker_time) / 3600) * 3600 = run_s
          AND start_s + 60 <= watermark_before_s) AS n_late_groups
FROM hourly_runs
