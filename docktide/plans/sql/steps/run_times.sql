-- Every readable run time in the tables, with its clock digits, offset and instant.
WITH texts AS (
    SELECT metadata.collected_at AS text FROM status_snapshots
    UNION SELECT metadata.collected_at FROM info_snapshots
    UNION SELECT collected_at FROM processed_readings
    UNION SELECT logical_date FROM feed_responses
    UNION SELECT strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') FROM feed_responses
), parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[T ]([0-2]\d:[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?$',
        ['ymd', 'hm', 'secs', 'zone']))
    FROM texts
), clocks AS (
    SELECT text, replace(zone, 'Z', '+00:00') AS zone,
           try_cast(ymd || ' ' || if(hm = '', '00:00', hm) || if(secs = '', ':00', secs)
                    AS TIMESTAMP) AS clock,
           CASE zone WHEN '' THEN NULL WHEN 'Z' THEN 0
                ELSE if(zone[1] = '-', -1, 1) * (zone[2:3]::INT * 60 + zone[5:6]::INT)
           END AS offset_minutes
    FROM parts
    WHERE ymd >= '0001' AND hm < '24' AND zone[2:] <= '18:00'
)
SELECT *,
       strftime(clock, '%Y%m%dT%H%M%SZ') AS clock_stamp,
       strftime(clock, 'year=%Y/month=%m/day=%d/hour=%H') AS folder,
       (clock - to_minutes(coalesce(offset_minutes, 0))) AT TIME ZONE 'UTC' AS instant,
       date_trunc('hour', instant AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS run_hour
FROM clocks
WHERE clock IS NOT NULL
