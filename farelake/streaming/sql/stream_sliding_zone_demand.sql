WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           pulocationid, total_amount
    FROM billed_trips
    WHERE hour IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trips, sum(total_amount) AS total_fare
FROM windowed
GROUP BY ALL
