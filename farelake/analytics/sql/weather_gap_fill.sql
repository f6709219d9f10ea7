WITH degrees AS (SELECT hour AS read_at, temperature AS value FROM city_weather WHERE temperature IS NOT NULL),
millimetres AS (SELECT hour AS read_at, precipitation AS value FROM city_weather WHERE precipitation IS NOT NULL),
neighbours AS (
    SELECT hour, total_trips, earlier.value AS first_value, later.value AS last_value, rain.value AS rain_value,
           epoch(hour - earlier.read_at) / 3600 AS elapsed,
           epoch(later.read_at - earlier.read_at) / 3600 AS gap,
           epoch(hour - rain.read_at) / 3600 AS rain_age
    FROM trips_per_hour
    ASOF LEFT JOIN degrees earlier ON hour >= earlier.read_at
    ASOF LEFT JOIN degrees later ON hour <= later.read_at
    ASOF LEFT JOIN millimetres rain ON hour >= rain.read_at
)
SELECT hour, total_trips,
       CASE WHEN gap = 0 THEN first_value
            WHEN gap <= 12 THEN first_value + (last_value - first_value) * elapsed / gap END AS temperature,
       CASE WHEN gap = 0 THEN 'measured' WHEN gap <= 12 THEN 'interpolated' ELSE 'missing' END AS temperature_source,
       if(rain_age <= 3, rain_value, NULL) AS precipitation,
       if(rain_age <= 3, floor(rain_age)::INTEGER, NULL) AS precipitation_age
FROM neighbours
