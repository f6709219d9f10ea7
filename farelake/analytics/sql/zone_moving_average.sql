SELECT *, if(count(*) OVER week = 168, avg(total_trips) OVER week, NULL) AS moving_avg
FROM zone_demand
WINDOW week AS (PARTITION BY pulocationid ORDER BY hour ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING)
