WITH counts AS (
    SELECT network_id, station_id, count(DISTINCT hour_match) AS open_hours,
           count(DISTINCT hour_match) FILTER (num_bikes_available = 0) AS empty_hours
    FROM processed_readings
    WHERE station_id IS NOT NULL AND is_renting = 1
    GROUP BY ALL
)
SELECT network_id,
       row_number() OVER (PARTITION BY network_id ORDER BY empty_hours DESC, station_id)::INT AS place,
       station_id, empty_hours, open_hours, empty_hours / open_hours AS empty_share
FROM counts
WHERE empty_hours > 0
QUALIFY place <= 10
