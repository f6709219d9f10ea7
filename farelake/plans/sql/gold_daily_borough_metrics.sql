SELECT day, pickup_borough, count(*) AS total_trips, sum(total_amount) AS total_fare
FROM clean_january
GROUP BY ALL
