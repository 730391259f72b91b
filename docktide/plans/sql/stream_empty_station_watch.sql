WITH readings AS (
    SELECT network_id, station_id, file_id, instant, arg_max(num_bikes_available, position) AS bikes
    FROM status_rows JOIN status_hours USING (file_id)
    WHERE station_id IS NOT NULL AND num_bikes_available >= 0
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(instant > max(instant) OVER (
                  PARTITION BY network_id, station_id ORDER BY file_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS applied
    FROM readings
), stocked AS (
    SELECT *, max(instant) FILTER (applied AND bikes > 0)
              OVER (PARTITION BY network_id, station_id) AS last_stocked
    FROM judged
)
SELECT network_id, station_id, max(instant) AS observed_at,
       arg_max(bikes, instant) FILTER (applied) AS bikes,
       min(instant) FILTER (applied AND coalesce(instant > last_stocked, true)) AS empty_since,
       count(*) FILTER (NOT applied) AS stale_count
FROM stocked
GROUP BY network_id, station_id
