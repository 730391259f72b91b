SELECT network_id, snapshot_id, count(*) AS write_count,
       max(file_id) FILTER (kind = 'status') AS status_file_id,
       max(file_id) FILTER (kind = 'info') AS info_file_id,
       max(file_id) FILTER (kind = 'weather') AS weather_file_id,
       min(landed_at) FILTER (kind = 'status') AS status_at,
       min(landed_at) FILTER (kind = 'info') AS info_at,
       min(landed_at) FILTER (kind = 'weather') AS weather_at,
       count(DISTINCT kind) = 3 AS complete
FROM stamped_writes
GROUP BY network_id, snapshot_id
