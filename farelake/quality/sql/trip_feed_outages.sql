WITH months AS (SELECT TRY_CAST(file_month || '-01' AS TIMESTAMP) AS month FROM taxi_trips),
calendar AS (
    SELECT hour
    FROM (SELECT unnest(range(min(month), max(month) + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour FROM months)
    -- The clock skips this hour on the second Sunday of March.
    WHERE NOT (month(hour) = 3 AND day(hour) BETWEEN 8 AND 14 AND isodow(hour) = 7 AND hour(hour) = 2)
),
pickups AS (
    SELECT vendorid, hour, count(*) AS trips
    FROM all_trips JOIN calendar USING (hour)
    WHERE vendorid IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT *,
           coalesce(sum(coalesce(trips, 0)) OVER weekly / nullif(count(*) OVER weekly - 1, 0),
                    sum(coalesce(trips, 0)) OVER daily / nullif(count(*) OVER daily - 1, 0)) AS usual,
           count(trips) OVER (PARTITION BY vendorid ORDER BY hour) AS active_hours_so_far
    FROM (SELECT vendorid, unnest((SELECT list(hour) FROM calendar)) AS hour FROM pickups GROUP BY vendorid)
    LEFT JOIN pickups USING (vendorid, hour)
    WINDOW weekly AS (PARTITION BY vendorid, isodow(hour), hour(hour)), daily AS (PARTITION BY vendorid, hour(hour))
)
SELECT vendorid, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours, sum(usual) AS expected_trips
FROM hours
WHERE trips IS NULL
GROUP BY vendorid, active_hours_so_far
HAVING exp(-expected_trips) < 0.0001
