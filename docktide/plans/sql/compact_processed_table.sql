SELECT network_id, (hour_match AT TIME ZONE 'UTC')::DATE AS day, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, count(DISTINCT snapshot_id) AS snapshot_count,
       sum(num_bikes_available)::BIGINT AS bikes_after
FROM (SELECT *, count(*) AS copies FROM processed_readings GROUP BY ALL)
GROUP BY ALL
