WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT network_id, station_id, hour_match, bikes, hour(hour_match AT TIME ZONE 'UTC') + 1 AS term,
           row_number() OVER (PARTITION BY network_id, station_id ORDER BY hour_match) AS n
    FROM station_values
), states AS (
    SELECT network_id, station_id, n, hour_match, term, bikes::DOUBLE AS level,
           [0::DOUBLE FOR i IN range(24)] AS season, 0::DOUBLE AS errors
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT network_id, station_id, n, hour_match, term, level + 0.25 * miss,
           season[:term - 1] || [season[term] + 0.5 * miss] || season[term + 1:], errors + abs(miss)
    FROM (SELECT v.*, level, season, errors, v.bikes - (level + season[v.term]) AS miss
          FROM states s
          JOIN numbered v
            ON v.network_id = s.network_id AND v.station_id = s.station_id AND v.n = s.n + 1)
)
SELECT network_id, station_id, n AS hour_count, hour_match AS last_hour, level,
       level + season[term % 24 + 1] AS next_forecast, errors / nullif(n - 1, 0) AS mae
FROM states
QUALIFY n = max(n) OVER (PARTITION BY network_id, station_id)
