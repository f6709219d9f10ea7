WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, total_amount,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 30 MINUTES AS after_pause
    FROM billed_trips
    WHERE hour IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       count(*) AS total_trips, sum(total_amount) AS total_fare
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM pickups)
GROUP BY pulocationid, spell
