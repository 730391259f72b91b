SELECT network_id, station_id, hour_match, num_bikes_available AS bikes,
       hour_match AT TIME ZONE 'Europe/Paris' AS local_time
FROM processed_readings
WHERE station_id IS NOT NULL AND num_bikes_available >= 0
QUALIFY row_number() OVER (PARTITION BY network_id, station_id, hour_match
                           ORDER BY snapshot_id DESC, num_bikes_available DESC) = 1
