SELECT pickup_borough, isodow(hour)::INTEGER AS weekday, hour(hour)::INTEGER AS hour_of_day,
       sum(total_trips) / 13 AS avg_trips,
       sum(total_fare) / sum(total_trips) AS avg_fare,
       100 * sum(total_trips) / sum(sum(total_trips)) OVER (PARTITION BY pickup_borough) AS percentage
FROM borough_demand
GROUP BY 1, 2, 3
