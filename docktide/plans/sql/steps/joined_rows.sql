SELECT r.network_id, t.run_hour AS hour_match, s.station_id, s.num_bikes_available,
       s.num_docks_available, s.is_installed, s.is_renting, s.is_returning, s.collected_at,
       i.capacity, i.lat, i.lon, i.name,
       w.weather_code, w.temperature, w.weather_time, w.weather_description, r.snapshot_id,
       s.position, i.position AS info_position, w.position AS weather_position
FROM chosen_runs r
JOIN status_rows s ON s.file_id = r.status_file_id
JOIN status_hours t ON t.file_id = s.file_id
LEFT JOIN info_rows i ON i.file_id = r.info_file_id AND i.station_id = s.station_id
LEFT JOIN matched_forecasts w ON w.file_id = r.weather_file_id AND w.hour_match = t.run_hour
