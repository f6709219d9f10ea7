WITH uncovered AS (
    SELECT hour, weather.hour IS NULL AS unlabelled, coalesce(pickups, 0) AS pickups,
           hour - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour) AS stretch
    FROM quarter_hours
    LEFT JOIN city_weather weather USING (hour)
    LEFT JOIN (SELECT hour, count(*) AS pickups FROM all_trips GROUP BY hour) USING (hour)
    WHERE temperature IS NULL OR precipitation IS NULL
)
SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
       count(*) FILTER (unlabelled) AS unlabelled_hours, sum(pickups)::BIGINT AS trips
FROM uncovered
GROUP BY stretch
