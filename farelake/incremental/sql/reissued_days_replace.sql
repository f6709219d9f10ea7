WITH latest AS (SELECT service_day, max(revision) AS revision FROM trip_reissues GROUP BY service_day),
current_trips AS (
    SELECT day, pulocationid, total_amount, NULL::INTEGER AS revision
    FROM all_trips ANTI JOIN latest ON day = service_day
    UNION ALL
    SELECT service_day::TIMESTAMP, pulocationid, total_amount, revision
    FROM trip_reissues JOIN latest USING (service_day, revision)
    WHERE tpep_pickup_datetime::DATE = service_day
)
SELECT day, borough AS pickup_borough, count(*) AS total_trips, sum(total_amount) AS total_fare, revision
FROM current_trips JOIN zone_lookup ON location_id = pulocationid
WHERE day IS NOT NULL AND borough IS NOT NULL AND total_amount >= 0
GROUP BY ALL
