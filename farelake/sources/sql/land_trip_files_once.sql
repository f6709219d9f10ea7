SELECT file_month,
       if(file_month = (SELECT min(file_month) FROM taxi_trips), 'skipped', 'landed') AS second_run,
       count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips
GROUP BY file_month
