SELECT network_id, station_id, hour_match, bikes,
       max(bikes) OVER (hours RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS bikes_1h_ago,
       max(bikes) OVER (hours RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS bikes_24h_ago,
       max(bikes) OVER (hours RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING) AS bikes_168h_ago,
       avg(bikes) OVER (hours RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS mean_24h,
       hour(local_time)::INT AS local_hour, isodow(local_time)::INT AS weekday,
       temperature, weather_code,
       max(bikes) OVER (hours RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS bikes_next_hour
FROM station_values JOIN hour_weather USING (network_id, hour_match)
WINDOW hours AS (PARTITION BY network_id, station_id ORDER BY epoch_ms(hour_match) // 3600000)
