SELECT file_id, network_id, path, landed_at,
       hourly.time AS labels, hourly.temperature_2m AS temperatures, hourly.weather_code AS codes,
       nullif(regexp_extract(path, 'snapshot_(\d{8}T\d{6}Z)\.json', 1), '') AS snapshot_id
FROM weather_snapshots
