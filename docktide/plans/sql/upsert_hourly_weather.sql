SELECT network_id, hour_match, file_id, temperature, weather_code, weather_description
FROM forecast_rows
WHERE hour_match IS NOT NULL AND temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY network_id, hour_match
                           ORDER BY file_id DESC, position DESC) = 1
