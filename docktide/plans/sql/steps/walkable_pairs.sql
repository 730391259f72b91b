SELECT * FROM (
    SELECT a.network_id, a.station_id, b.station_id AS other_id,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
           ))) AS distance_m
    FROM station_places a
    JOIN station_places b ON a.network_id = b.network_id AND a.station_id != b.station_id
)
WHERE distance_m <= 500
