WITH carried AS (
    SELECT *, unnest([0, 1, 2, 3]) AS age_hours
    FROM (SELECT network_id, station_id, bikes, hour_match AS seen_at,
                 max(hour_match) OVER (PARTITION BY network_id, station_id) AS last_hour
          FROM station_values)
)
SELECT network_id, station_id, seen_at + to_hours(age_hours) AS hour_match,
       arg_min(bikes, age_hours) AS bikes, min(age_hours) AS age_hours
FROM carried
WHERE seen_at + to_hours(age_hours) <= last_hour
GROUP BY 1, 2, 3
