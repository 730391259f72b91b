WITH elements AS (
    SELECT kind, network_id, fetched_at, unnest(json_extract(payload, '$.data.stations[*]')) AS entry
    FROM checked_responses
    WHERE kind IN ('status', 'info') AND fault IS NULL
), fields AS (
    SELECT *, unnest(json_keys(entry)) AS field, unnest(json_type(entry, '$.*')) AS type_name
    FROM elements
    WHERE json_type(entry) = 'OBJECT'
)
SELECT kind, field,
       CASE type_name WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string' ELSE lower(type_name)
       END AS json_type,
       count(*) AS entry_count, count(DISTINCT network_id) AS network_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
