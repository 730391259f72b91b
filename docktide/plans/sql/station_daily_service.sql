WITH flagged AS (
    SELECT *, coalesce(is_installed = 1 AND is_renting = 1 AND is_returning = 1, false) AS serving
    FROM processed_readings
    WHERE station_id IS NOT NULL
)
SELECT network_id, station_id, (hour_match AT TIME ZONE 'Europe/Paris')::DATE AS day,
       count(DISTINCT hour_match) AS hours_seen,
       count(DISTINCT hour_match) FILTER (NOT serving) AS hours_out,
       count(DISTINCT hour_match) FILTER (serving AND num_bikes_available = 0) AS hours_empty,
       count(DISTINCT hour_match) FILTER (serving AND num_docks_available = 0) AS hours_full,
       (hours_seen - count(DISTINCT hour_match) FILTER (
           NOT serving OR num_bikes_available = 0 OR num_docks_available = 0)) / hours_seen
           AS usable_share
FROM flagged
GROUP BY 1, 2, 3
