SELECT file_id, position, network_id, station_id, num_bikes_available, num_docks_available,
       is_installed, is_renting, is_returning, collected_at
FROM status_rows
