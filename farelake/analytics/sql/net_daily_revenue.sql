WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY record) > 1 AS repeated
    FROM (SELECT * EXCLUDE (file_month) FROM all_trips) record
    WHERE day IS NOT NULL AND pickup_borough IS NOT NULL AND total_amount IS NOT NULL
)
SELECT day, pickup_borough,
       coalesce(sum(total_amount) FILTER (total_amount >= 0), 0) AS total_fare,
       coalesce(sum(total_amount) FILTER (total_amount >= 0 AND repeated), 0) AS repeated_fare,
       coalesce(sum(-total_amount) FILTER (total_amount < 0 AND NOT repeated), 0) AS refunded_fare,
       sum(total_amount) FILTER (NOT repeated) AS net_fare
FROM records
GROUP BY day, pickup_borough
