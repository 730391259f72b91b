SELECT kind, network_id, snapshot_id, file_id, landed_at
FROM (SELECT 'status' AS kind, network_id, snapshot_id, file_id, landed_at FROM status_writes
      UNION ALL SELECT 'info', network_id, snapshot_id, file_id, landed_at FROM info_writes
      UNION ALL SELECT 'weather', network_id, snapshot_id, file_id, landed_at FROM weather_writes)
WHERE snapshot_id IS NOT NULL
