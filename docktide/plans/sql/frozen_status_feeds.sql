WITH contents AS (
    SELECT network_id, snapshot_id,
           list_sort(list(DISTINCT [station_id, num_bikes_available, num_docks_available,
                                    is_installed, is_renting, is_returning]::VARCHAR)) AS content
    FROM status_rows
    WHERE file_id IN (SELECT status_file_id FROM paired_runs)
    GROUP BY ALL
), marked AS (
    SELECT *, content IS DISTINCT FROM
              lag(content) OVER (PARTITION BY network_id ORDER BY snapshot_id) AS differs
    FROM contents
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY network_id ORDER BY snapshot_id) AS stretch
    FROM marked
)
SELECT network_id, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
       count(*) AS snapshot_count
FROM numbered
GROUP BY network_id, stretch
HAVING count(*) >= 3
