WITH measured AS (
    SELECT pickup_borough,
           ['passenger_count', 'trip_distance', 'total_amount', 'temperature', 'precipitation'] AS names,
           [if(isnan(figure), NULL, figure)
            FOR figure IN [passenger_count, trip_distance, total_amount, temperature, precipitation]] AS figures
    FROM clean_trips LEFT JOIN city_weather USING (hour)
),
cells AS (
    SELECT pickup_borough, metric_x, x, unnest(names) AS metric_y, unnest(figures) AS y
    FROM (SELECT *, unnest(names) AS metric_x, unnest(figures) AS x FROM measured)
)
SELECT pickup_borough, metric_x, metric_y, count(x + y) AS pairs,
       if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1,
          corr(x, y), NULL) AS correlation
FROM cells
GROUP BY ALL
