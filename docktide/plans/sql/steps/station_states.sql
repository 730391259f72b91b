SELECT network_id, station_id, hour_match, max(capacity) AS capacity,
       max(num_bikes_available::DOUBLE + num_docks_available) AS places,
       bool_or((is_installed = 1 AND is_renting = 1) IS NOT TRUE) AS closed
FROM processed_readings
WHERE station_id IS NOT NULL AND num_bikes_available >= 0
GROUP BY ALL
