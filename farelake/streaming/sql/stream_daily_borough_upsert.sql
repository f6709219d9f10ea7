SELECT day, pickup_borough, count(*) AS total_trips, sum(total_amount) AS total_fare,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY day) AS percentage
FROM clean_trips
GROUP BY day, pickup_borough
