SELECT response_id, network_id, kind, fault
FROM checked_responses
WHERE kind IN ('status', 'info') AND fault IS NOT NULL
