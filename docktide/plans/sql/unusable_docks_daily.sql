SELECT network_id, station_id, (hour_match AT TIME ZONE 'Europe/Paris')::DATE AS day,
       count(*) AS reading_count, max(capacity) AS capacity,
       min(missing)::BIGINT AS least_unusable, max(missing)::BIGINT AS most_unusable,
       sum(missing) / sum(capacity) AS unusable_share
FROM (SELECT *, greatest(capacity::HUGEINT - num_bikes_available - num_docks_available, 0) AS missing
      FROM processed_readings
      WHERE station_id IS NOT NULL AND is_installed = 1 AND capacity > 0
        AND num_bikes_available >= 0 AND num_docks_available >= 0)
GROUP BY 1, 2, 3
HAVING max(missing) > 0
