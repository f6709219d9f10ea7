WITH hours AS (
    SELECT *,
           avg(total_trips) FILTER (precipitation = 0) OVER (PARTITION BY pulocationid, isodow(hour), hour(hour))
               AS expectation,
           precipitation > 0 AND expectation IS NOT NULL AS counted
    FROM zone_demand LEFT JOIN city_weather USING (hour)
)
SELECT pulocationid,
       count(*) FILTER (counted) AS wet_hours,
       coalesce(sum(total_trips) FILTER (counted), 0)::BIGINT AS wet_trips,
       coalesce(sum(expectation) FILTER (counted), 0) AS expected_trips,
       wet_trips / nullif(expected_trips, 0) AS lift
FROM hours
GROUP BY pulocationid
