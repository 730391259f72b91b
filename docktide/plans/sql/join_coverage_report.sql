SELECT network_id, snapshot_id, count(*) AS row_count, count(DISTINCT position) AS status_entries,
       count(*) - count(lat) AS null_lat_rows,
       count(*) - count(info_position) AS no_station_rows,
       count(*) - count(temperature) AS null_temperature_rows,
       count(*) - count(weather_position) AS no_weather_rows,
       count(weather_code) - count(weather_description) AS unknown_code_rows
FROM joined_rows
GROUP BY ALL
