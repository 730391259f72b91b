WITH marked AS (
    SELECT *, (capacity, lat, lon, name) IS DISTINCT FROM lag((capacity, lat, lon, name))
              OVER (PARTITION BY network_id, station_id ORDER BY snapshot_id) AS differs
    FROM current_info_rows
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY network_id, station_id ORDER BY snapshot_id)::INT
              AS version
    FROM marked
)
SELECT network_id, station_id, version, capacity, lat, lon, name,
       min(snapshot_id) AS valid_from, max(snapshot_id) AS last_seen,
       lead(min(snapshot_id)) OVER (PARTITION BY network_id, station_id ORDER BY version) AS valid_to,
       count(*) AS snapshot_count
FROM numbered
GROUP BY network_id, station_id, version, capacity, lat, lon, name
