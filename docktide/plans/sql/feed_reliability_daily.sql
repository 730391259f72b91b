SELECT network_id, kind, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS attempts,
       count(*) FILTER (fault IN ('no_answer', 'http_error')) AS transport_failures,
       count(*) FILTER (fault NOT IN ('no_answer', 'http_error')) AS payload_failures,
       count(*) FILTER (fault IS NOT NULL AND EXISTS (
           SELECT 1 FROM checked_responses later
           WHERE later.fault IS NULL AND later.response_id > r.response_id
             AND later.network_id = r.network_id AND later.kind = r.kind
             AND later.logical_date = r.logical_date)) AS recovered
FROM checked_responses r
WHERE kind IN ('status', 'info', 'weather')
GROUP BY 1, 2, 3
