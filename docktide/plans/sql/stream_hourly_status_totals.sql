SELECT network_id, run_hour AS hour_match, count(DISTINCT file_id) AS file_count,
       count(*) AS entry_count, count(*) FILTER (num_bikes_available = 0) AS empty_entries,
       coalesce(sum(num_bikes_available) FILTER (num_bikes_available > 0), 0)
           / count(DISTINCT file_id) AS mean_total_bikes
FROM status_rows JOIN status_hours USING (file_id)
WHERE file_id IN (SELECT min(file_id) FROM status_writes GROUP BY network_id, path)
GROUP BY ALL
