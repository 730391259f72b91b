WITH offers AS (
    SELECT p.*, v.hour_match, v.bikes
    FROM walkable_pairs p
    JOIN station_values v ON v.network_id = p.network_id AND v.station_id = p.other_id
    WHERE v.bikes > 0
)
SELECT network_id, station_id, hour_match, other_id AS nearest_station_id, distance_m,
       offers.bikes AS bikes_there
FROM station_values here LEFT JOIN offers USING (network_id, station_id, hour_match)
WHERE here.bikes = 0
QUALIFY row_number() OVER (PARTITION BY network_id, station_id, hour_match
                           ORDER BY distance_m, other_id) = 1
