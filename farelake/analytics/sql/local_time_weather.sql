-- New York is 4 or 5 hours behind GMT. A repeated hour fits both and takes 4; a skipped one fits neither and takes 5.
WITH converted AS (
    SELECT *,
           if(timezone('America/New_York', timezone('UTC', hour + INTERVAL 4 HOURS)) = hour,
              hour + INTERVAL 4 HOURS, hour + INTERVAL 5 HOURS) AS gmt_hour
    FROM trips_per_hour
)
SELECT converted.hour, gmt_hour, total_trips, shifted.temperature, shifted.precipitation,
       unshifted.temperature AS unshifted_temperature
FROM converted
LEFT JOIN city_weather shifted ON shifted.hour = gmt_hour
LEFT JOIN city_weather unshifted ON unshifted.hour = converted.hour
