SELECT response_id, network_id, fault
FROM checked_responses
WHERE kind = 'weather' AND fault IS NOT NULL
