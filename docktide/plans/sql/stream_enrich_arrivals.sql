-- step: chosen_runs
SELECT network_id, snapshot_id,
       min(file_id) FILTER (kind = 'status') AS status_file_id,
       min(file_id) FILTER (kind = 'info') AS info_file_id,
       min(file_id) FILTER (kind = 'weather') AS weather_file_id
FROM stamped_writes
GROUP BY ALL
HAVING count(DISTINCT kind) = 3;

SELECT * FROM enriched_rows
