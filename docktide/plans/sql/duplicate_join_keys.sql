-- Only the labels matter here, so forecasts that lack another list count too.
WITH labels AS (
    SELECT file_id, network_id, try_cast(label || ':00' AS TIMESTAMP) AS wall
    FROM (SELECT file_id, network_id, unnest(hourly.time) AS label FROM weather_snapshots)
    WHERE regexp_full_match(label, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
), keys AS (
    SELECT 'info' AS kind, file_id, station_id::VARCHAR AS join_key, network_id FROM info_rows
    UNION ALL
    SELECT 'weather', file_id, strftime(wall - to_hours(
               if((wall - to_hours(2)) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris' = wall, 2, 1)
           ), '%Y-%m-%dT%H'), network_id
    FROM labels
)
SELECT *, count(*) AS occurrences
FROM keys
WHERE join_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
