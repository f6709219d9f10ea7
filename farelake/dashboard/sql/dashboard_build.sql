SELECT count(*) AS hourly_records,
       coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
       (SELECT coalesce(sum(trips), 0)::BIGINT FROM dashboard_boroughs) AS borough_trips,
       (SELECT max(trips) * 1.15::DOUBLE FROM dashboard_boroughs) AS axis_max
FROM complete_january_hours
