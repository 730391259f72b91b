-- step: document_values
SELECT response_id AS file_id, fullkey,
       regexp_extract(fullkey, '\[(\d+)\]', 1)::INT + 1 AS position,
       replace(regexp_replace(fullkey, '\[\d+\]', ''), '"', '') AS member,
       CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT) END AS whole,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number,
       CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS words
FROM landed_documents, json_tree(payload)
WHERE regexp_matches(fullkey, '\[\d+\]');

-- step: stamped_writes
SELECT kind, network_id, clock_stamp AS snapshot_id, response_id AS file_id, fetched_at AS landed_at
FROM landed_documents;

-- step: status_hours
SELECT response_id AS file_id, run_hour, collected_at FROM landed_documents;

-- step: status_rows
SELECT file_id, position, collected_at,
       max(whole) FILTER (member = '$.data.stations.station_id') AS station_id,
       max(whole) FILTER (member = '$.data.stations.numBikesAvailable') AS num_bikes_available,
       max(whole) FILTER (member = '$.data.stations.numDocksAvailable') AS num_docks_available,
       max(whole) FILTER (member = '$.data.stations.is_installed') AS is_installed,
       max(whole) FILTER (member = '$.data.stations.is_renting') AS is_renting,
       max(whole) FILTER (member = '$.data.stations.is_returning') AS is_returning
FROM document_values JOIN status_hours USING (file_id)
WHERE starts_with(fullkey, '$.data.stations[')
GROUP BY ALL;

-- step: info_rows
SELECT file_id, position,
       max(whole) FILTER (member = '$.data.stations.station_id') AS station_id,
       max(whole) FILTER (member = '$.data.stations.capacity') AS capacity,
       max(number) FILTER (member = '$.data.stations.lat') AS lat,
       max(number) FILTER (member = '$.data.stations.lon') AS lon,
       max(words) FILTER (member = '$.data.stations.name') AS name
FROM document_values
WHERE starts_with(fullkey, '$.data.stations[')
GROUP BY ALL;

-- step: weather_writes
SELECT file_id, network_id, fetched_at AS landed_at, labels,
       CASE WHEN json_type(payload, '$.hourly.temperature_2m') = 'ARRAY'
            THEN coalesce(numbers, []) END AS temperatures,
       CASE WHEN json_type(payload, '$.hourly.weather_code') = 'ARRAY'
            THEN coalesce(wholes, []) END AS codes
FROM (SELECT file_id,
             list(words ORDER BY position) FILTER (member = '$.hourly.time') AS labels,
             list(number ORDER BY position) FILTER (member = '$.hourly.temperature_2m') AS numbers,
             list(whole ORDER BY position) FILTER (member = '$.hourly.weather_code') AS wholes
      FROM document_values
      GROUP BY file_id)
JOIN landed_documents ON response_id = file_id;

SELECT * FROM enriched_rows
