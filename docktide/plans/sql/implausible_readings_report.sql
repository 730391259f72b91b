SELECT network_id, (hour_match AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
       count(*) - count(station_id) AS no_station_id,
       count(*) FILTER (num_bikes_available IS NULL OR num_docks_available IS NULL) AS missing_count,
       count(*) FILTER (num_bikes_available < 0 OR num_docks_available < 0) AS negative_count,
       count(*) FILTER (num_bikes_available::HUGEINT + num_docks_available > capacity)
           AS over_capacity,
       count(*) - count(*) FILTER (is_installed IN (0, 1) AND is_renting IN (0, 1)
                                   AND is_returning IN (0, 1)) AS bad_flag,
       count(*) - count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180
                                   AND NOT (lat = 0 AND lon = 0)) AS bad_position,
       count(station_id) - count(DISTINCT snapshot_id || '/' || station_id) AS surplus_rows
FROM processed_readings
GROUP BY ALL
