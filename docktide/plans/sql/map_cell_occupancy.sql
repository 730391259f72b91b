SELECT network_id, floor(lat * 128)::INT AS cell_y, floor(lon * 128)::INT AS cell_x,
       hour(hour_match AT TIME ZONE 'Europe/Paris')::INT AS local_hour,
       count(*) AS reading_count, count(DISTINCT station_id) AS station_count,
       sum(num_bikes_available) / (sum(num_bikes_available) + sum(num_docks_available)) AS occupancy
FROM processed_readings
WHERE num_bikes_available >= 0 AND num_docks_available >= 0
  AND NOT (num_bikes_available = 0 AND num_docks_available = 0)
  AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
