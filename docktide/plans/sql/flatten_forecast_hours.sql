SELECT file_id, position, network_id, weather_time, hour_match, temperature, weather_code,
       weather_description
FROM forecast_rows
