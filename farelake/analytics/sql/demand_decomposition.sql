WITH smoothed AS (
    SELECT pickup_borough, hour, total_trips, if(count(*) OVER week = 168, avg(total_trips) OVER week, NULL) AS trend
    FROM borough_demand
    WINDOW week AS (PARTITION BY pickup_borough ORDER BY hour ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING)
)
SELECT *,
       avg(total_trips - trend) OVER (PARTITION BY pickup_borough, isodow(hour), hour(hour)) AS seasonal,
       total_trips - trend - seasonal AS remainder
FROM smoothed
