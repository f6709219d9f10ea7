SELECT 'bronze_trips' AS table_name, count(*) AS row_count, count(*) AS total_trips
FROM all_trips WHERE month = '2024-01-01'
UNION ALL
SELECT 'bronze_zones', count(*), NULL FROM (SELECT DISTINCT location_id FROM taxi_zones)
UNION ALL
SELECT 'bronze_weather_time', count(*), NULL FROM (SELECT unnest(hourly.time) FROM weather_docs)
UNION ALL
SELECT 'bronze_weather_temperature', count(*), NULL FROM (SELECT unnest(hourly.temperature_2m) FROM weather_docs)
UNION ALL
SELECT 'bronze_weather_precipitation', count(*), NULL FROM (SELECT unnest(hourly.precipitation) FROM weather_docs)
UNION ALL
SELECT 'silver_trips', count(*), count(*) FROM clean_january
UNION ALL
SELECT 'gold_hourly', count(DISTINCT hour), count(*) FROM clean_january
UNION ALL
SELECT 'gold_daily', count(DISTINCT (day, pickup_borough)), count(*) FROM clean_january
