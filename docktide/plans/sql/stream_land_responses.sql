SELECT network_id, object_key, response_id, kind, item_count FROM landed_documents
