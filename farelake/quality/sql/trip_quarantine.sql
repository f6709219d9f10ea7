SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, total_amount,
       pulocationid, dolocationid, file_month,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time'
            WHEN total_amount IS NULL THEN 'amount_missing'
            WHEN total_amount < 0 THEN 'amount_negative'
            WHEN location_id IS NULL THEN 'zone_unknown'
            WHEN borough IS NULL THEN 'borough_missing' END AS reason
FROM taxi_trips LEFT JOIN zone_lookup ON location_id = pulocationid
WHERE reason IS NOT NULL
