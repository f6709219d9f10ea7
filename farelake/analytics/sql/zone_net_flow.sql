WITH movements (location_id, hour, step) AS (
    SELECT pulocationid, hour, -1 FROM billed_trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM billed_trips
)
SELECT location_id, hour,
       count(*) FILTER (step = -1) AS departures,
       count(*) FILTER (step = 1) AS arrivals,
       sum(step)::BIGINT AS net_flow,
       (sum(sum(step)) OVER (PARTITION BY location_id, hour::DATE ORDER BY hour))::BIGINT AS day_balance
FROM movements
WHERE location_id IS NOT NULL AND hour IS NOT NULL
GROUP BY location_id, hour
