WITH known_then AS (
    SELECT *
    FROM city_entries
    WHERE fetched_at < '2024-02-08'
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY response_id DESC, position DESC) = 1
)
SELECT hour, count(*) AS trips_updated,
       known_then.temperature AS old_temperature, city_weather.temperature AS new_temperature,
       known_then.precipitation AS old_precipitation, city_weather.precipitation AS new_precipitation
FROM clean_january LEFT JOIN known_then USING (hour) LEFT JOIN city_weather USING (hour)
WHERE old_temperature IS DISTINCT FROM new_temperature OR old_precipitation IS DISTINCT FROM new_precipitation
GROUP BY ALL
