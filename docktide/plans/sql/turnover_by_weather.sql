SELECT weather_description, floor(temperature / 5)::BIGINT * 5 AS temperature_band,
       count(*) AS station_hours, avg(abs(change)) AS mean_turnover,
       avg((bikes = 0)::INT) AS empty_share
FROM station_changes
JOIN hour_weather USING (network_id, hour_match)
LEFT JOIN weather_codes USING (weather_code)
GROUP BY ALL
