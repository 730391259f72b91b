WITH neighbours AS (
    SELECT network_id, snapshot_id,
           lag(snapshot_id) OVER (PARTITION BY network_id ORDER BY snapshot_id) AS previous
    FROM paired_runs
    WHERE info_file_id IN (SELECT file_id FROM info_rows)
    QUALIFY previous IS NOT NULL
), listed AS (
    SELECT n.*, station_id, 'added' AS event
    FROM neighbours n JOIN current_info_rows USING (network_id, snapshot_id)
    UNION ALL
    SELECT n.*, station_id, 'removed'
    FROM neighbours n
    JOIN current_info_rows i ON i.network_id = n.network_id AND i.snapshot_id = n.previous
)
SELECT network_id, snapshot_id, station_id, min(event) AS event, previous AS previous_snapshot_id
FROM listed
GROUP BY ALL
HAVING count(*) = 1
