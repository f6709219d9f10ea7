WITH listed (lookup, lookup_key) AS (
    SELECT unnest(['pickup_zone', 'dropoff_zone']), location_id::VARCHAR FROM taxi_zones
    UNION ALL SELECT 'weather_hour', label FROM city_entries
),
wanted (lookup, lookup_key) AS (
    SELECT 'pickup_zone', pulocationid::VARCHAR FROM all_trips
    UNION ALL SELECT 'dropoff_zone', dolocationid::VARCHAR FROM all_trips
    UNION ALL SELECT 'weather_hour', strftime(hour, '%Y-%m-%dT%H:%M') FROM all_trips
)
SELECT lookup, lookup_key, matches, coalesce(uses, 0) AS trips, trips * (matches - 1) AS extra_rows
FROM (SELECT lookup, lookup_key, count(lookup_key) AS matches FROM listed GROUP BY ALL)
LEFT JOIN (SELECT lookup, lookup_key, count(*) AS uses FROM wanted GROUP BY ALL) USING (lookup, lookup_key)
WHERE matches > 1
