WITH merged AS (
    SELECT location_id,
           CASE WHEN stored.location_id IS NULL THEN 'inserted'
                WHEN exported.location_id IS NULL THEN 'absent'
                WHEN stored.zone IS DISTINCT FROM exported.zone THEN 'updated'
                WHEN stored.borough IS DISTINCT FROM exported.borough THEN 'updated'
                ELSE 'unchanged' END AS change,
           if(change = 'absent', stored.zone, exported.zone) AS zone,
           if(change = 'absent', stored.borough, exported.borough) AS borough,
           stored.zone AS old_zone,
           stored.borough AS old_borough
    FROM zone_lookup AS stored FULL JOIN exported_zones AS exported USING (location_id)
)
SELECT *, (SELECT count(*) FROM taxi_trips WHERE pulocationid = location_id) AS trips FROM merged
