SELECT network_id, station_id, lat, lon
FROM processed_readings
WHERE station_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
QUALIFY row_number() OVER (PARTITION BY network_id, station_id
                           ORDER BY hour_match DESC, lat DESC, lon DESC) = 1
