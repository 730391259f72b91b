SELECT network_id, station_id, isodow(local_time) >= 6 AS weekend,
       hour(local_time)::INT AS local_hour, count(*) AS hour_count, avg(bikes) AS mean_bikes,
       median(bikes::DOUBLE) AS median_bikes, avg((bikes = 0)::INT) AS empty_share
FROM station_values
GROUP BY ALL
