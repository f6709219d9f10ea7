WITH rides AS (
    SELECT *, floor(600 * trip_distance / (epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 6e7)) / 10 AS speed
    FROM clean_trips
    WHERE trip_distance > 0 AND trip_distance <= 100 AND duration BETWEEN 60 AND 10800
),
slots AS (
    SELECT pickup_borough, isodow(day) > 5 AS weekend, hour(hour)::INTEGER AS hour_of_day, count(*) AS trips,
           list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median_mph
    FROM rides
    GROUP BY 1, 2, 3
)
SELECT *,
       100 * median_mph / nullif(max(median_mph) FILTER (trips >= 30) OVER (PARTITION BY pickup_borough), 0)
           AS free_flow_percentage
FROM slots
