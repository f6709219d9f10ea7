WITH lines AS (
    SELECT *,
           min(temperature) OVER () < max(temperature) OVER () AS varies,
           if(varies, regr_slope(total_trips, temperature) OVER (), NULL) AS slope,
           if(varies, regr_intercept(total_trips, temperature) OVER (), NULL) AS intercept,
           if(varies AND min(total_trips) OVER () < max(total_trips) OVER (),
              regr_r2(total_trips, temperature) OVER (), NULL) AS r2
    FROM complete_january_hours
)
SELECT hour, temperature, total_trips, intercept + slope * temperature AS fitted, slope, intercept, r2
FROM lines
