SELECT file_id, network_id, coalesce(f.snapshot_id, clock_stamp) AS snapshot_id,
       CASE WHEN f.snapshot_id IS NOT NULL THEN 'path'
            WHEN clock_stamp IS NOT NULL THEN 'collected_at' END AS id_source,
       folder, run_hour AS hour_match, offset_minutes
FROM status_writes f LEFT JOIN run_times ON text = collected_at
