SELECT pulocationid, hour, pickup_zone, pickup_borough,
       count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       temperature, precipitation
FROM clean_trips LEFT JOIN city_weather USING (hour)
GROUP BY ALL
