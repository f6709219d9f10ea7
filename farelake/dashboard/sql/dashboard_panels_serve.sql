WITH hours AS (SELECT *, strftime(hour, '%Y-%m-%dT%H:%M') AS label FROM complete_january_hours),
points AS (
    SELECT 'volume' AS panel, row_number() OVER (ORDER BY hour) AS position, label, total_trips::DOUBLE AS value
    FROM hours
    UNION ALL
    (SELECT 'moving_average', row_number() OVER (ORDER BY hour), label,
            if(count(*) OVER week = 168, avg(total_trips) OVER week, NULL)
     FROM hours
     WINDOW week AS (ORDER BY hour ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING))
    UNION ALL
    SELECT 'trend', row_number() OVER (ORDER BY temperature, hour), label,
           if(min(temperature) OVER () < max(temperature) OVER (),
              regr_intercept(total_trips, temperature) OVER ()
                  + regr_slope(total_trips, temperature) OVER () * temperature,
              NULL)
    FROM hours
    UNION ALL
    SELECT 'hour_of_day', row_number() OVER (ORDER BY hour_of_day), hour_of_day, avg(total_trips)
    FROM (SELECT strftime(hour, '%H') AS hour_of_day, total_trips FROM hours)
    GROUP BY hour_of_day
    UNION ALL
    SELECT 'borough', row_number() OVER (ORDER BY trips, pickup_borough), pickup_borough, trips
    FROM dashboard_boroughs
)
SELECT panel, position::INTEGER AS position, label, value FROM points
