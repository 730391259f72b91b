WITH candidates AS (
    SELECT network_id, station_id, instant AS observed_at, num_bikes_available, num_docks_available,
           'stored' AS source, NULL AS file_id, NULL AS position
    FROM processed_readings JOIN run_times ON text = collected_at
    UNION ALL
    SELECT network_id, station_id, instant, num_bikes_available, num_docks_available,
           'landed', file_id, position
    FROM status_rows JOIN status_hours USING (file_id)
)
SELECT * EXCLUDE (file_id, position)
FROM candidates
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY network_id, station_id
    ORDER BY observed_at DESC, file_id DESC NULLS LAST, position DESC,
             num_bikes_available DESC NULLS LAST, num_docks_available DESC NULLS LAST) = 1
