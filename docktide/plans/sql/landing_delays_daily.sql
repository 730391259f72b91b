WITH delays AS (
    SELECT network_id, (instant AT TIME ZONE 'UTC')::DATE AS day,
           (epoch_us(landed_at) - epoch_us(instant)) / 60e6 AS minutes
    FROM status_writes JOIN status_hours USING (file_id)
    QUALIFY file_id = min(file_id) OVER (PARTITION BY network_id, path, instant)
)
SELECT network_id, day, count(*) AS file_count, count(*) FILTER (minutes > 120) AS late_files,
       avg(minutes) AS mean_minutes, max(minutes) AS longest_minutes
FROM delays
GROUP BY ALL
