SELECT network_id, object_key, response_id, kind, collected_at, item_count AS record_count
FROM landed_documents
WHERE kind != 'weather'
