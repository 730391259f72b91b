SELECT s.network_id, s.snapshot_id, s.position, s.station_id, s.num_bikes_available,
       i.snapshot_id AS info_snapshot_id, capacity, lat, lon, name
FROM status_rows s
LEFT JOIN current_info_rows i
  ON i.network_id = s.network_id AND i.station_id = s.station_id AND i.snapshot_id <= s.snapshot_id
WHERE s.file_id IN (SELECT status_file_id FROM paired_runs)
QUALIFY row_number() OVER (PARTITION BY s.file_id, s.position ORDER BY i.snapshot_id DESC) = 1
