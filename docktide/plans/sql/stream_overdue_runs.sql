WITH timed AS (
    SELECT *, least(status_at, info_at, weather_at) AS first_landed_at,
           first_landed_at + to_minutes(60) AS deadline
    FROM paired_runs
)
SELECT network_id, snapshot_id, first_landed_at,
       concat_ws(',', if(status_at <= deadline, NULL, 'status'), if(info_at <= deadline, NULL, 'info'),
                 if(weather_at <= deadline, NULL, 'weather')) AS overdue_kinds,
       CASE WHEN complete THEN greatest(status_at, info_at, weather_at) END AS completed_at
FROM timed
WHERE overdue_kinds != ''
