WITH span AS (
    SELECT generate_series(min(observation_time)::DATE, max(observation_time)::DATE, INTERVAL 1 DAY) AS days
    FROM point_weather
),
wanted AS (
    SELECT latitude, longitude, unnest((SELECT days FROM span))::DATE AS day
    FROM (SELECT DISTINCT latitude, longitude FROM weather_json)
),
complete AS (
    SELECT latitude, longitude, observation_time::DATE AS day
    FROM point_weather
    WHERE temperature IS NOT NULL AND precipitation IS NOT NULL AND minute(observation_time) = 0
    GROUP BY ALL
    HAVING count(*) = 24
),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY latitude, longitude ORDER BY day))::INTEGER AS stretch
    FROM wanted ANTI JOIN complete USING (latitude, longitude, day)
)
SELECT latitude, longitude, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days
FROM missing
GROUP BY latitude, longitude, stretch
