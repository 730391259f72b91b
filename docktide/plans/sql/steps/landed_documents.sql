SELECT network_id, response_id, kind, payload, item_count, run_hour, clock_stamp, fetched_at,
       'raw/' || kind || '/' || folder || '/snapshot_' || clock_stamp || '.json' AS object_key,
       replace(strftime(clock, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || zone AS collected_at
FROM checked_responses
JOIN run_times
  ON text = coalesce(logical_date, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'))
WHERE fault IS NULL AND kind IN ('status', 'info', 'weather')
QUALIFY response_id = max(response_id) OVER (PARTITION BY network_id, kind, clock_stamp)
