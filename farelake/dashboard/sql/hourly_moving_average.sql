SELECT hour, total_trips, if(count(*) OVER week = 168, avg(total_trips) OVER week, NULL) AS moving_avg
FROM complete_january_hours
WINDOW week AS (ORDER BY hour ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING)
