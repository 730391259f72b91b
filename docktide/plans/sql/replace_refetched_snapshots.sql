WITH before AS (
    SELECT network_id, snapshot_id, count(*) AS n, sum(num_bikes_available)::BIGINT AS bikes
    FROM processed_readings GROUP BY ALL
), fresh AS (
    SELECT network_id, snapshot_id, count(*) AS n, sum(num_bikes_available)::BIGINT AS bikes
    FROM enriched_rows GROUP BY ALL
)
SELECT network_id, snapshot_id, fresh.n IS NOT NULL AS replaced,
       before.n AS rows_before, coalesce(fresh.n, before.n) AS rows_after,
       before.bikes AS bikes_before, if(replaced, fresh.bikes, before.bikes) AS bikes_after
FROM before LEFT JOIN fresh USING (network_id, snapshot_id)
