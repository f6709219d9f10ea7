WITH shifts AS (
    SELECT metric, unnest(range(-12, 13))::INTEGER AS shift_hours
    FROM (VALUES ('temperature'), ('precipitation')) metrics (metric)
),
readings AS (UNPIVOT city_weather ON temperature, precipitation INTO NAME metric VALUE reading),
paired AS (
    SELECT metric, shift_hours, reading, total_trips
    FROM shifts
    JOIN readings USING (metric)
    JOIN trips_per_hour ON trips_per_hour.hour = readings.hour - INTERVAL 1 HOUR * shift_hours
)
SELECT metric, shift_hours, count(reading) AS pairs,
       if(count(DISTINCT reading) > 1 AND count(DISTINCT total_trips) > 1, corr(total_trips, reading), NULL)
           AS correlation
FROM shifts LEFT JOIN paired USING (metric, shift_hours)
GROUP BY ALL
