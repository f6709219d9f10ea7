WITH times (source, seen_at) AS (
    SELECT 'trips', tpep_pickup_datetime FROM taxi_trips
    UNION ALL SELECT 'city_weather', hour FROM city_entries
    UNION ALL SELECT 'point_weather', fetched_at FROM weather_json
    UNION ALL SELECT unnest(['trips', 'city_weather', 'point_weather']), NULL
)
SELECT source,
       max(seen_at) FILTER (seen_at <= '2024-04-01') AS latest,
       (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(latest)) // 1000000 AS lag_seconds,
       count(*) FILTER (seen_at > '2024-04-01') AS future_rows,
       coalesce(lag_seconds <= 86400, false) AS passed
FROM times
GROUP BY source
