SELECT CASE WHEN month IS NULL THEN 'undated'
            WHEN strftime(month, '%Y-%m') < file_month THEN 'late'
            WHEN strftime(month, '%Y-%m') > file_month THEN 'early'
            ELSE 'bronze' END AS destination,
       file_month, day, count(*) AS row_count, count(*) FILTER (trip_distance < 0) AS negative_distances
FROM all_trips
GROUP BY ALL
