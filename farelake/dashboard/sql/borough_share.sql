WITH shares AS (
    SELECT pickup_borough, count(*) AS total_trips, count(*) / (SELECT count(*) FROM clean_january) * 100 AS percentage
    FROM clean_january
    GROUP BY pickup_borough
)
SELECT *,
       (row_number() OVER (ORDER BY total_trips, pickup_borough))::INTEGER AS bar_order,
       format('{:,} ({:.1f}%)', total_trips, percentage) AS label
FROM shares
