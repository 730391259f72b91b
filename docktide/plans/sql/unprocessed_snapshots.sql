SELECT r.network_id, r.snapshot_id, path AS status_path, coalesce(len(stations), 0) AS entry_count,
       complete AS ready
FROM paired_runs r
ANTI JOIN processed_readings USING (network_id, snapshot_id)
JOIN status_writes ON file_id = status_file_id
