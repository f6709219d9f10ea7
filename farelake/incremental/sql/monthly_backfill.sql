WITH classified AS (
    SELECT *, strftime(month, '%Y-%m') AS pickup_month,
           pickup_month = file_month AND total_amount >= 0 AND pickup_borough IS NOT NULL AS in_silver
    FROM all_trips
)
SELECT file_month,
       count(*) AS source_rows,
       count(*) FILTER (pickup_month < file_month) AS late_rows,
       count(*) FILTER (pickup_month > file_month) AS early_rows,
       count(*) FILTER (pickup_month IS NULL) AS undated_rows,
       count(*) FILTER (pickup_month = file_month) AS bronze_rows,
       count(*) FILTER (in_silver) AS silver_rows,
       coalesce(sum(total_amount) FILTER (in_silver), 0) AS total_fare
FROM classified
GROUP BY file_month
