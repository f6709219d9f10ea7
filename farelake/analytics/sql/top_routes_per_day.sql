SELECT day, pickup_borough,
       (row_number() OVER busiest_first)::INTEGER AS place,
       pulocationid, dolocationid, pickup_zone, dropoff_zone, count(*) AS total_trips, sum(total_amount) AS total_fare
FROM clean_trips
WHERE dolocationid IS NOT NULL
GROUP BY day, pickup_borough, pulocationid, dolocationid, pickup_zone, dropoff_zone
WINDOW busiest_first AS (PARTITION BY day, pickup_borough ORDER BY count(*) DESC, pulocationid, dolocationid)
QUALIFY place <= 10
