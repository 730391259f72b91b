SELECT file_id, network_id, snapshot_id, collected_at, position::INT AS position, e.station_id,
       e.numBikesAvailable AS num_bikes_available, e.numDocksAvailable AS num_docks_available,
       e.is_installed, e.is_renting, e.is_returning
FROM (SELECT *, unnest(stations) AS e, generate_subscripts(stations, 1) AS position
      FROM status_writes)
