SELECT * EXCLUDE (info_position, weather_position)
FROM joined_rows
QUALIFY row_number() OVER (PARTITION BY network_id, snapshot_id, position
                           ORDER BY info_position DESC, weather_position DESC) = 1
