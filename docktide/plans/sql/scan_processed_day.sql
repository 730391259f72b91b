SELECT processed_readings.*, strftime(clock, '%Y') AS year, strftime(clock, '%m') AS month,
       strftime(clock, '%d') AS day, strftime(clock, '%H') AS hour
FROM processed_readings JOIN run_times ON text = collected_at
WHERE clock::DATE = DATE '2026-10-22'
