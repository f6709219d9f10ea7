SELECT hour, count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       count(DISTINCT file_month) AS files, max(file_month) AS last_file_month
FROM clean_trips
GROUP BY hour
