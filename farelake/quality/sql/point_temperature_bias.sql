WITH readings AS (SELECT * FROM point_weather WHERE isfinite(temperature)),
medians AS (
    SELECT observation_time, list(floor(temperature * 10 + 0.5) ORDER BY temperature)[(count(*) + 1) // 2] / 10 AS usual
    FROM readings
    GROUP BY observation_time
    HAVING count(*) >= 3
)
SELECT latitude, longitude, count(usual) AS hours, avg(temperature - usual) AS bias,
       max(abs(temperature - usual)) AS largest_difference
FROM (SELECT DISTINCT latitude, longitude FROM weather_json)
LEFT JOIN (SELECT * FROM readings JOIN medians USING (observation_time)) USING (latitude, longitude)
GROUP BY ALL
