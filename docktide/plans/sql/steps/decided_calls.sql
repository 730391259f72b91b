WITH resolved AS (
    SELECT call_id, network_id,
           nullif(regexp_extract(status_path, 'snapshot_(\d{8}T\d{6}Z)\.json', 1), '') AS stamp,
           (SELECT max(file_id) FROM status_writes f WHERE f.network_id = c.network_id
              AND f.path = replace(c.status_path, 's3://', 's3a://')) AS status_file_id,
           (SELECT max(file_id) FROM info_writes f WHERE f.network_id = c.network_id
              AND f.path = replace(c.info_path, 's3://', 's3a://')) AS info_file_id,
           (SELECT max(file_id) FROM weather_writes f WHERE f.network_id = c.network_id
              AND f.path = replace(c.weather_path, 's3://', 's3a://')) AS weather_file_id
    FROM transform_calls c
), judged AS (
    SELECT resolved.*, coalesce(stamp, clock_stamp) AS snapshot_id, CASE
        WHEN status_file_id IS NULL OR info_file_id IS NULL OR weather_file_id IS NULL
            THEN 'absent_file'
        WHEN status_file_id NOT IN (SELECT file_id FROM status_rows) THEN 'no_stations'
        WHEN clock_stamp IS NULL THEN 'bad_time'
    END AS failure
    FROM resolved LEFT JOIN status_hours ON file_id = status_file_id
)
SELECT judged.*, CASE
    WHEN failure IS NOT NULL THEN 'failed'
    WHEN is_stored THEN 'skipped'
    WHEN call_id > min(call_id) OVER (PARTITION BY network_id, snapshot_id, failure) THEN 'skipped'
    ELSE 'written'
END AS outcome
FROM judged
LEFT JOIN (SELECT DISTINCT network_id, snapshot_id, true AS is_stored FROM processed_readings)
USING (network_id, snapshot_id)
