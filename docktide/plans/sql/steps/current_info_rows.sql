-- Each station's last entry in the latest write of each information snapshot.
SELECT * FROM info_rows
WHERE station_id IS NOT NULL AND file_id IN (SELECT info_file_id FROM paired_runs)
QUALIFY position = max(position) OVER (PARTITION BY file_id, station_id)
