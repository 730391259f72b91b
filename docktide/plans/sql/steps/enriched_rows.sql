SELECT * EXCLUDE (position, info_position, weather_position) FROM joined_rows
