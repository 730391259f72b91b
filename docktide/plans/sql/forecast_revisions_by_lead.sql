WITH counted AS (
    SELECT * FROM forecast_rows
    WHERE hour_match IS NOT NULL AND isfinite(temperature)
    QUALIFY position = max(position) OVER (PARTITION BY file_id, hour_match)
), finals AS (
    SELECT * FROM counted QUALIFY file_id = max(file_id) OVER (PARTITION BY network_id, hour_match)
)
SELECT epoch_ms(hour_match) // 3600000 - epoch_ms(early.landed_at) // 3600000 AS lead_hours,
       count(*) AS pair_count, avg(abs(early.temperature - finals.temperature)) AS mean_abs_revision,
       count(*) FILTER (early.weather_code != finals.weather_code) AS code_changes
FROM counted early JOIN finals USING (network_id, hour_match)
WHERE early.file_id != finals.file_id AND lead_hours >= 0
GROUP BY ALL
