WITH metrics AS (SELECT ['total_trips', 'avg_fare', 'avg_distance', 'temperature', 'precipitation'] AS names),
cells AS (SELECT *, unnest(range(1, 6)) AS y FROM (SELECT names, unnest(range(1, 6)) AS x FROM metrics)),
hours AS (
    SELECT [total_trips, avg_fare, avg_distance, temperature, precipitation] AS figures FROM complete_january_hours
)
SELECT names[x] AS metric_x, names[y] AS metric_y,
       (SELECT if(count(DISTINCT figures[x]) > 1 AND count(DISTINCT figures[y]) > 1,
                  round_even(corr(figures[x], figures[y]), 2) + 0.0, NULL)
        FROM hours) AS correlation
FROM cells
