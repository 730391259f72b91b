WITH runs AS (
    SELECT * FROM paired_runs
    WHERE status_file_id IN (SELECT file_id FROM status_rows)
      AND info_file_id IN (SELECT file_id FROM info_rows)
), listed AS (
    SELECT network_id, snapshot_id, station_id, 'status_only' AS side
    FROM status_rows WHERE file_id IN (SELECT status_file_id FROM runs)
    UNION
    SELECT network_id, snapshot_id, station_id, 'info_only'
    FROM info_rows WHERE file_id IN (SELECT info_file_id FROM runs)
), one_sided AS (
    SELECT * FROM listed
    WHERE station_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY network_id, snapshot_id, station_id) = 1
)
SELECT network_id, station_id, side, count(*) AS run_count,
       min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id
FROM one_sided
GROUP BY ALL
