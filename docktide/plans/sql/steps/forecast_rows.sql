-- Paris is two hours ahead of UTC if that gives the label back, and otherwise one.
WITH positions AS (
    SELECT *, unnest(range(1, greatest(len(labels), len(temperatures), len(codes)) + 1)) AS position
    FROM weather_writes
    WHERE labels IS NOT NULL AND temperatures IS NOT NULL AND codes IS NOT NULL
), walls AS (
    SELECT file_id, network_id, landed_at, position::INT AS position,
           labels[position] AS weather_time, temperatures[position] AS temperature,
           codes[position] AS weather_code,
           CASE WHEN regexp_full_match(weather_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
                THEN try_cast(weather_time || ':00' AS TIMESTAMP) END AS wall
    FROM positions
)
SELECT *,
       date_trunc('hour', wall - to_hours(
           if((wall - to_hours(2)) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris' = wall, 2, 1)
       )) AT TIME ZONE 'UTC' AS hour_match
FROM walls LEFT JOIN weather_codes USING (weather_code)
