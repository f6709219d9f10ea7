WITH charges AS (
    SELECT month, pickup_borough, payment_type, total_amount,
           coalesce(COLUMNS([
               'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
               'congestion_surcharge', 'airport_fee'
           ]), 0)
    FROM clean_trips
)
SELECT month, pickup_borough, payment_type, count(*) AS total_trips, sum(total_amount) AS total_fare,
       sum(COLUMNS(* EXCLUDE (month, pickup_borough, payment_type, total_amount))),
       sum(round_even(100 * (total_amount - (
           fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
           + congestion_surcharge + airport_fee
       )), 0)) / 100 AS unexplained,
       100 * sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_percentage
FROM charges
GROUP BY month, pickup_borough, payment_type
