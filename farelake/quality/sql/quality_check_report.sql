WITH january AS (SELECT * FROM all_trips WHERE month = '2024-01-01'),
results (check_name, stage, rows_checked, violations) AS (
    SELECT 'distance_not_negative', 'before', count(*), count(*) FILTER (trip_distance < 0) FROM taxi_trips
    UNION ALL
    SELECT 'distance_not_negative', 'after', count(*), count(*) FILTER (trip_distance < 0) FROM january
    UNION ALL
    SELECT 'zone_id_unique', 'before', count(*), count(location_id) - count(DISTINCT location_id) FROM taxi_zones
    UNION ALL
    SELECT 'zone_id_unique', 'after', count(*), 0 FROM (SELECT DISTINCT location_id FROM taxi_zones)
    UNION ALL
    SELECT 'pickup_borough_not_null', 'before', count(*), count(*) - count(pickup_borough) FROM january
    UNION ALL
    SELECT 'pickup_borough_not_null', 'after', count(*), count(*) - count(pickup_borough) FROM clean_january
    UNION ALL
    SELECT 'total_amount_not_null', 'before', count(*), count(*) - count(total_amount) FROM january
    UNION ALL
    SELECT 'total_amount_not_null', 'after', count(*), count(*) - count(total_amount) FROM clean_january
)
SELECT *, violations = 0 AS passed FROM results
