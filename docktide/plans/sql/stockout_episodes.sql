WITH marked AS (
    SELECT v.*, c.previous_bikes IS DISTINCT FROM 0 AS starts
    FROM station_values v LEFT JOIN station_changes c USING (network_id, station_id, hour_match)
    WHERE v.bikes = 0
), episodes AS (
    SELECT network_id, station_id, min(hour_match) AS first_hour, max(hour_match) AS last_hour,
           count(*) AS hour_count
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY network_id, station_id ORDER BY hour_match)
                    AS episode
          FROM marked)
    GROUP BY network_id, station_id, episode
)
SELECT e.*, v.bikes AS bikes_after
FROM episodes e
LEFT JOIN station_values v
  ON v.network_id = e.network_id AND v.station_id = e.station_id
 AND v.hour_match = e.last_hour + to_hours(1)
