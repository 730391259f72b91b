SELECT file_id, network_id, snapshot_id, position::INT AS position,
       e.station_id, e.capacity, e.lat, e.lon, e.name
FROM (SELECT *, unnest(stations) AS e, generate_subscripts(stations, 1) AS position
      FROM info_writes)
