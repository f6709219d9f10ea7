WITH full_weather AS (SELECT * FROM city_weather WHERE temperature IS NOT NULL AND precipitation IS NOT NULL),
paired AS (
    SELECT *, if(temperature IS NULL, NULL, total_trips) AS demand FROM zone_demand LEFT JOIN full_weather USING (hour)
)
SELECT pulocationid, count(demand) AS hours,
       if(count(DISTINCT temperature) > 1, regr_slope(demand, temperature), NULL) AS slope,
       if(count(DISTINCT temperature) > 1, regr_intercept(demand, temperature), NULL) AS intercept,
       if(count(DISTINCT demand) > 1 AND count(DISTINCT temperature) > 1, corr(demand, temperature), NULL)
           AS temperature_corr,
       if(count(DISTINCT demand) > 1 AND count(DISTINCT precipitation) > 1, corr(demand, precipitation), NULL)
           AS precipitation_corr
FROM paired
GROUP BY pulocationid
