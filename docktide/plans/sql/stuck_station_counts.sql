WITH marked AS (
    SELECT v.*, closed, c.change IS DISTINCT FROM 0 AS starts
    FROM station_values v
    JOIN station_states USING (network_id, station_id, hour_match)
    LEFT JOIN station_changes c USING (network_id, station_id, hour_match)
)
SELECT network_id, station_id, min(hour_match) AS first_hour, max(hour_match) AS last_hour,
       count(*) AS hour_count, bikes, count(*) FILTER (closed) AS closed_hours
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY network_id, station_id ORDER BY hour_match)
                AS stretch
      FROM marked)
GROUP BY network_id, station_id, stretch, bikes
HAVING bikes > 0 AND count(*) >= 12
