SELECT network_id, snapshot_id, status_file_id, info_file_id, weather_file_id, complete,
       write_count, CASE WHEN complete THEN greatest(status_at, info_at, weather_at) END AS ready_at
FROM paired_runs
