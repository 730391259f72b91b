WITH covered AS (
    SELECT *, lag(hour_match) OVER (PARTITION BY network_id ORDER BY hour_match) AS previous
    FROM (SELECT DISTINCT network_id, hour_match FROM processed_readings)
)
SELECT network_id, previous + to_hours(1) AS first_missing, hour_match - to_hours(1) AS last_missing,
       (epoch_ms(hour_match) - epoch_ms(previous)) // 3600000 - 1 AS missing_hours
FROM covered
WHERE hour_match > previous + to_hours(1)
