WITH features AS (
    SELECT file_month, vendorid, ratecodeid, payment_type, passenger_count, pulocationid, dolocationid,
           hour(hour) AS hour_of_day, trip_distance AS trip_distance_below, duration / 60 AS minutes_below,
           total_amount AS total_amount_below
    FROM all_trips
),
shares AS (
    SELECT file_month, feature,
           if(feature NOT LIKE '%_below' OR raw IS NULL, raw,
              coalesce([edge FOR edge IN [0, 1, 2, 3, 5, 10, 15, 20, 30, 50, 100, 200] IF raw < edge][1], 'inf'::DOUBLE)
           ) AS value,
           count(*) / sum(count(*)) OVER (PARTITION BY file_month, feature) * 100 AS share
    FROM features UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (file_month))))
    GROUP BY 1, 2, 3
),
files AS (SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous FROM shares GROUP BY file_month),
changes AS (
    SELECT files.file_month, previous, feature, value, sum(if(shares.file_month = previous, -share, share)) AS change
    FROM files JOIN shares ON shares.file_month IN (files.file_month, previous)
    WHERE previous IS NOT NULL
    GROUP BY ALL
)
SELECT file_month, previous, feature, sum(abs(change)) / 2 AS moved_percentage,
       first(value ORDER BY change DESC, value DESC) AS most_grown_value, max(change) AS growth_points
FROM changes
GROUP BY ALL
