SELECT file_id, network_id, path, landed_at, data.data.stations,
       nullif(regexp_extract(path, 'snapshot_(\d{8}T\d{6}Z)\.json', 1), '') AS snapshot_id
FROM info_snapshots
