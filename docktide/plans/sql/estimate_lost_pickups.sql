WITH flags AS (
    SELECT *, (bikes > if(capacity > 0, capacity,
                          2 * median(places) OVER (PARTITION BY network_id, station_id))
              ) IS TRUE AS implausible
    FROM station_values JOIN station_states USING (network_id, station_id, hour_match)
), judged AS (
    SELECT c.*, CASE WHEN a.closed OR b.closed THEN 'closed'
                     WHEN a.implausible OR b.implausible THEN 'implausible'
                     WHEN c.previous_bikes = 0 THEN 'empty'
                     ELSE 'stocked' END AS state
    FROM station_changes c
    JOIN flags a USING (network_id, station_id, hour_match)
    JOIN flags b ON b.network_id = c.network_id AND b.station_id = c.station_id
                AND b.hour_match = c.hour_match - to_hours(1)
), hours AS (
    SELECT *, avg(greatest(-change, 0)) FILTER (state = 'stocked') OVER (
                  PARTITION BY network_id, station_id, hour(local_time), isodow(local_time) >= 6
              ) AS usual_pickups
    FROM judged
)
SELECT network_id, station_id, count(*) FILTER (state = 'empty') AS empty_hours,
       count(*) FILTER (state = 'empty' AND usual_pickups IS NULL) AS unknown_hours,
       count(*) FILTER (state = 'closed') AS closed_hours,
       count(*) FILTER (state = 'implausible') AS implausible_hours,
       (sum(greatest(-change, 0)) FILTER (state IN ('empty', 'stocked')))::DOUBLE AS pickups,
       coalesce(sum(usual_pickups) FILTER (state = 'empty'), 0) AS lost_pickups
FROM hours
GROUP BY ALL
HAVING empty_hours > 0
