SELECT network_id, snapshot_id, count(*) AS row_count, sum(num_bikes_available)::BIGINT AS bikes,
       count(temperature) AS temperature_rows, appended
FROM (SELECT *, false AS appended FROM processed_readings
      UNION ALL
      SELECT *, true FROM enriched_rows ANTI JOIN processed_readings USING (network_id, snapshot_id))
GROUP BY ALL
