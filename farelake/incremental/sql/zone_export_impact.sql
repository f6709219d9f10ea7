WITH moves AS (
    SELECT *, pickup_borough AS old_borough, borough AS new_borough
    FROM billed_trips JOIN exported_zones ON location_id = pulocationid
)
SELECT month, old_borough, new_borough, count(DISTINCT pulocationid) AS zones,
       count(*) AS total_trips, sum(total_amount) AS total_fare
FROM moves
WHERE month IS NOT NULL AND old_borough IS DISTINCT FROM new_borough
GROUP BY ALL
