WITH dated AS (
    SELECT *, hour(hour_match AT TIME ZONE 'UTC') AS hour_of_day,
           hour_match >= TIMESTAMPTZ '2026-10-23 00:00:00+00' AS is_test
    FROM station_values
), guesses AS (
    SELECT network_id, station_id, hour_match + to_hours(1) AS hour_match, 'last_hour' AS method,
           bikes AS guess
    FROM dated
    UNION ALL
    SELECT network_id, station_id, hour_match + to_hours(24), 'last_day', bikes FROM dated
    UNION ALL
    SELECT network_id, station_id, test.hour_match, 'hour_mean', avg(past.bikes)
    FROM dated test JOIN dated past USING (network_id, station_id, hour_of_day)
    WHERE test.is_test AND NOT past.is_test
    GROUP BY ALL
)
SELECT network_id, method, count(*) AS case_count, avg(abs(guess - bikes)) AS mae,
       sqrt(avg((guess - bikes) ** 2)) AS rmse
FROM dated JOIN guesses USING (network_id, station_id, hour_match)
WHERE is_test
GROUP BY ALL
