SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       file_month, total_amount, passenger_count, trip_distance, payment_type,
       count(*) OVER ride AS records
FROM taxi_trips
WINDOW ride AS (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
QUALIFY 1 = row_number() OVER (
    ride ORDER BY file_month DESC, total_amount DESC, passenger_count DESC, trip_distance DESC, payment_type DESC
)
