SELECT file_id, position, network_id, station_id, capacity, lat, lon, name FROM info_rows
