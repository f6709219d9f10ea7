SELECT month, pickup_borough, dropoff_borough,
       count(*) AS total_trips, sum(total_amount) AS total_fare, avg(trip_distance) AS avg_distance,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month, pickup_borough) AS percentage
FROM clean_trips
GROUP BY month, pickup_borough, dropoff_borough
