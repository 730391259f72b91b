SELECT network_id, hour_match, max(temperature) FILTER (isfinite(temperature)) AS temperature,
       max(weather_code) AS weather_code
FROM processed_readings
GROUP BY network_id, hour_match
