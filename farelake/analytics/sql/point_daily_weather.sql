WITH days AS (
    SELECT latitude, longitude, observation_time::DATE AS day, count(temperature) AS hours,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           avg(temperature) AS avg_temperature, sum(precipitation) AS total_precipitation
    FROM point_weather
    GROUP BY ALL
)
SELECT *, if(count(avg_temperature) OVER week = 7, avg(avg_temperature) OVER week, NULL) AS week_temperature
FROM days
WINDOW week AS (
    PARTITION BY latitude, longitude ORDER BY day RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING
)
