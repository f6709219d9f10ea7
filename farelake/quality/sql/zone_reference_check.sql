WITH uses AS (
    SELECT 'pickup' AS role, pulocationid AS location_id, pickup_borough AS borough, * FROM all_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, dropoff_borough, * FROM all_trips
)
SELECT role, location_id,
       CASE WHEN location_id IS NULL THEN 'null_id'
            WHEN location_id IN (SELECT location_id FROM zone_lookup) THEN 'no_borough'
            ELSE 'not_listed' END AS problem,
       count(*) AS trips,
       coalesce(sum(total_amount) FILTER (total_amount >= 0), 0) AS total_fare,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM uses
WHERE borough IS NULL
GROUP BY role, location_id
