SELECT day,
       count(*) AS bronze_trips,
       count(*) FILTER (total_amount IS NULL OR total_amount < 0) AS dropped_amount,
       count(*) FILTER (total_amount >= 0 AND pickup_borough IS NULL) AS dropped_borough,
       count(pickup_borough) FILTER (total_amount >= 0) AS silver_trips,
       count(pickup_borough) FILTER (total_amount >= 0 AND complete.total_trips IS NOT NULL) AS dashboard_trips
FROM all_trips LEFT JOIN complete_january_hours AS complete USING (hour)
WHERE month = '2024-01-01'
GROUP BY day
