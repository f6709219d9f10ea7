SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, total_amount,
       pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, temperature, precipitation
FROM clean_january LEFT JOIN city_weather USING (hour)
