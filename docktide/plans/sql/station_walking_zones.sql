WITH RECURSIVE reached AS (
    SELECT network_id, station_id, station_id AS member FROM station_places
    UNION
    SELECT r.network_id, r.station_id, p.other_id
    FROM reached r JOIN walkable_pairs p ON p.network_id = r.network_id AND p.station_id = r.member
)
SELECT network_id, station_id, min(member) AS zone_id, count(*) AS zone_size,
       (SELECT count(*) FROM walkable_pairs p
        WHERE p.network_id = r.network_id AND p.station_id = r.station_id) AS neighbour_count
FROM reached r
GROUP BY network_id, station_id
