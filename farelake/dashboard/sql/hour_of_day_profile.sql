SELECT hour(hour)::INTEGER AS hour_of_day, count(*) AS hours, avg(total_trips) AS avg_trips
FROM complete_january_hours
GROUP BY ALL
