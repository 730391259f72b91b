SELECT network_id, station_id, local_time::DATE AS day, count(*) AS change_count,
       coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bikes_in,
       coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS bikes_out,
       max(abs(change)) AS largest_change
FROM station_changes
GROUP BY ALL
