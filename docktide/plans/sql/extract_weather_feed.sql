SELECT network_id, object_key, response_id, item_count AS hour_count,
       CASE WHEN json_type(payload, '$.hourly.temperature_2m') = 'ARRAY'
            THEN json_array_length(payload, '$.hourly.temperature_2m')::BIGINT
       END AS temperature_count
FROM landed_documents
WHERE kind = 'weather'
