WITH outcomes (file_month, check_name, violated) AS (
    SELECT file_month, 'distance_not_negative', trip_distance < 0 FROM all_trips
    UNION ALL SELECT file_month, 'amount_present', total_amount IS NULL FROM all_trips
    UNION ALL SELECT file_month, 'amount_not_negative', total_amount < 0 FROM all_trips
    UNION ALL SELECT file_month, 'pickup_borough_known', pickup_borough IS NULL FROM all_trips
    UNION ALL SELECT file_month, 'pickup_in_month', strftime(month, '%Y-%m') IS DISTINCT FROM file_month FROM all_trips
)
SELECT file_month, check_name, count(*) AS rows_checked, count(*) FILTER (violated) AS violations,
       violations = 0 AS passed
FROM outcomes
GROUP BY file_month, check_name
