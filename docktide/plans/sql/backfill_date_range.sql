SELECT enriched_rows.*, strftime(clock, '%Y') AS year, strftime(clock, '%m') AS month,
       strftime(clock, '%d') AS day, strftime(clock, '%H') AS hour
FROM enriched_rows
ANTI JOIN processed_readings USING (network_id, snapshot_id)
JOIN run_times ON text = collected_at
WHERE snapshot_id[:8] BETWEEN '20261023' AND '20261024'
