WITH vertices AS (
    SELECT location_id, string_split(unnest(regexp_extract_all(the_geom, '[-0-9.]+ [-0-9.]+')), ' ')::DOUBLE[] AS vertex
    FROM taxi_zones
),
centres AS (
    SELECT location_id AS pulocationid,
           (min(vertex[1]) + max(vertex[1])) / 2 AS east,
           (min(vertex[2]) + max(vertex[2])) / 2 AS north
    FROM vertices
    GROUP BY ALL
),
nearest AS (
    SELECT pulocationid, (
        SELECT min({
            metres: floor(2 * 6371000 * asin(sqrt(
                sin(radians(latitude - north) / 2) ^ 2
                + cos(radians(north)) * cos(radians(latitude)) * sin(radians(longitude - east) / 2) ^ 2
            ))),
            latitude: latitude,
            longitude: longitude
        })
        FROM (SELECT DISTINCT latitude, longitude FROM weather_json)
    ) AS point
    FROM centres
),
hours AS (
    SELECT pulocationid, hour, count(*) AS total_trips, point.latitude AS latitude, point.longitude AS longitude
    FROM billed_trips JOIN nearest USING (pulocationid)
    WHERE hour IS NOT NULL
    GROUP BY ALL
)
SELECT hours.*, temperature, precipitation
FROM hours LEFT JOIN (SELECT *, observation_time AS hour FROM point_weather) USING (latitude, longitude, hour)
