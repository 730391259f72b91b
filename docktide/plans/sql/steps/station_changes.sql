SELECT now.*, before.bikes AS previous_bikes, now.bikes - before.bikes AS change
FROM station_values now
JOIN station_values before
  ON before.network_id = now.network_id AND before.station_id = now.station_id
 AND before.hour_match = now.hour_match - to_hours(1)
