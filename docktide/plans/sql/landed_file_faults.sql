WITH station_files AS (
    SELECT 'status' AS kind, file_id, network_id, path, metadata, data IS NULL AS unreadable,
           [e.station_id FOR e IN data.data.stations] AS ids
    FROM status_snapshots
    UNION ALL
    SELECT 'info', file_id, network_id, path, metadata, data IS NULL,
           [e.station_id FOR e IN data.data.stations]
    FROM info_snapshots
), judged AS (
    SELECT kind, file_id, network_id, path, CASE
        WHEN unreadable THEN 'unreadable'
        WHEN coalesce(len(ids), 0) = 0 THEN 'no_stations'
        WHEN clock IS NULL THEN 'bad_time'
        WHEN metadata.record_count IS DISTINCT FROM len(ids) THEN 'count_mismatch'
        WHEN list_count(ids) < len(ids) THEN 'null_station_id'
    END AS fault
    FROM station_files LEFT JOIN run_times ON text = metadata.collected_at
    UNION ALL
    SELECT 'weather', file_id, network_id, path, CASE
        WHEN hourly IS NULL THEN 'unreadable'
        WHEN coalesce(len(hourly.time), 0) = 0 THEN 'no_hours'
        WHEN hourly.temperature_2m IS NULL OR hourly.weather_code IS NULL THEN 'missing_list'
        WHEN len(hourly.time) != len(hourly.temperature_2m)
          OR len(hourly.time) != len(hourly.weather_code) THEN 'uneven_lists'
        WHEN file_id IN (SELECT file_id FROM forecast_rows WHERE wall IS NULL) THEN 'bad_time'
    END
    FROM weather_snapshots
)
SELECT * FROM judged WHERE fault IS NOT NULL
