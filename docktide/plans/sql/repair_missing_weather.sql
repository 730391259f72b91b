WITH donors AS (
    SELECT network_id, hour_match + to_hours(age) AS served_hour, hour_match AS donor_hour,
           weather_code, temperature, weather_time, weather_description
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM processed_readings
          WHERE weather_time IS NOT NULL AND isfinite(temperature))
    QUALIFY row_number() OVER (
        PARTITION BY network_id, served_hour
        ORDER BY age, snapshot_id DESC, temperature DESC, weather_code DESC NULLS LAST,
                 weather_time DESC, weather_description DESC NULLS LAST) = 1
)
SELECT r.* REPLACE (
           if(donor_hour IS NULL, r.weather_code, d.weather_code) AS weather_code,
           if(donor_hour IS NULL, r.temperature, d.temperature) AS temperature,
           if(donor_hour IS NULL, r.weather_time, d.weather_time) AS weather_time,
           if(donor_hour IS NULL, r.weather_description, d.weather_description)
               AS weather_description),
       donor_hour
FROM processed_readings r
LEFT JOIN donors d
  ON d.network_id = r.network_id AND d.served_hour = if(r.weather_time IS NULL, r.hour_match, NULL)
