WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS payload,
           if(kind = 'weather', 'hourly', 'data') AS holder,
           if(kind = 'weather', 'time', 'stations') AS items
    FROM feed_responses
), typed AS (
    SELECT *, json_type(payload) AS payload_type,
           json_type(payload, '$.' || holder) AS holder_type,
           json_type(payload, '$.' || holder || '.' || items) AS items_type,
           json_array_length(payload, '$.' || holder || '.' || items)::BIGINT AS item_count
    FROM parsed
)
SELECT *, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN payload IS NULL THEN 'not_json'
    WHEN payload_type = 'NULL' THEN 'null_payload'
    WHEN payload_type != 'OBJECT' THEN 'not_object'
    WHEN holder_type IS NULL THEN 'no_' || holder
    WHEN holder_type != 'OBJECT' THEN holder || '_not_object'
    WHEN items_type IS NULL THEN 'no_' || items
    WHEN items_type != 'ARRAY' THEN items || '_not_list'
    WHEN item_count = 0 THEN if(kind = 'weather', 'zero_hours', 'zero_stations')
END AS fault
FROM typed
