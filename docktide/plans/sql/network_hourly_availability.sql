WITH used AS (
    SELECT * FROM processed_readings
    WHERE station_id IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY network_id, hour_match)
), stations AS (
    SELECT network_id, hour_match, snapshot_id, station_id,
           max(num_bikes_available) FILTER (num_bikes_available >= 0) AS b,
           max(num_docks_available) FILTER (num_docks_available >= 0) AS d,
           max(temperature) FILTER (isfinite(temperature)) AS t
    FROM used
    GROUP BY ALL
)
SELECT network_id, hour_match, snapshot_id, count(*) AS station_count,
       coalesce(sum(b), 0)::BIGINT AS bikes, coalesce(sum(d), 0)::BIGINT AS docks,
       count(*) FILTER (b = 0) AS empty_stations, count(*) FILTER (d = 0) AS full_stations,
       max(t) AS temperature
FROM stations
GROUP BY ALL
