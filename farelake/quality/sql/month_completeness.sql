SELECT month, file_month, count(*) AS total_trips, sum(total_amount) AS total_fare,
       100 * sum(count(*)) OVER (PARTITION BY month ORDER BY file_month) / sum(count(*)) OVER (PARTITION BY month)
           AS delivered_percentage
FROM billed_trips
WHERE month IS NOT NULL
GROUP BY month, file_month
