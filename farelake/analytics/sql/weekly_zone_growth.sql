WITH weeks AS (
    SELECT pulocationid, date_trunc('week', day)::DATE AS week_start, count(*) AS total_trips
    FROM billed_trips
    WHERE day IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT weeks.*,
       coalesce(earlier.total_trips, 0) AS previous_trips,
       100 * (weeks.total_trips - earlier.total_trips) / earlier.total_trips AS growth_percentage,
       (rank() OVER (PARTITION BY weeks.week_start ORDER BY weeks.total_trips DESC))::INTEGER AS week_rank
FROM weeks
LEFT JOIN weeks earlier ON earlier.pulocationid = weeks.pulocationid AND earlier.week_start = weeks.week_start - 7
