WITH real_labels AS (
    SELECT response_id, count(*) AS named, count(DISTINCT observation_time) AS different
    FROM point_entries
    GROUP BY response_id
),
counts AS (
    SELECT response_id,
           len(labels)::INTEGER AS time_count,
           coalesce(len(temperatures), 0)::INTEGER AS temperature_count,
           coalesce(len(precipitations), 0)::INTEGER AS precipitation_count,
           (temperature_count - coalesce(list_count(temperatures), 0)
            + precipitation_count - coalesce(list_count(precipitations), 0))::INTEGER AS null_readings,
           (time_count - coalesce(named, 0))::INTEGER AS bad_labels,
           coalesce(named - different, 0)::INTEGER AS repeated_labels
    FROM point_responses LEFT JOIN real_labels USING (response_id)
    WHERE len(labels) > 0
)
SELECT response_id,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN time_count IS NULL THEN 'no_data'
            WHEN time_count = temperature_count AND time_count = precipitation_count THEN 'ok'
            ELSE 'ragged' END AS status,
       counts.* EXCLUDE (response_id)
FROM point_responses LEFT JOIN counts USING (response_id)
