WITH totals AS (
    SELECT month, pickup_borough, pulocationid, count(*) AS total_trips, sum(total_amount) AS total_fare,
           [part FOR part IN [month::VARCHAR, pickup_borough, pulocationid::VARCHAR] IF part IS NOT NULL] AS path
    FROM clean_trips
    GROUP BY ROLLUP (month, pickup_borough, pulocationid)
    HAVING count(*) > 0
)
SELECT ['total', 'month', 'borough', 'zone'][len(totals.path) + 1] AS level,
       totals.* EXCLUDE (path),
       100 * totals.total_fare / nullif(above.total_fare, 0) AS fare_percentage
FROM totals LEFT JOIN totals above ON len(totals.path) > 0 AND above.path = array_pop_back(totals.path)
