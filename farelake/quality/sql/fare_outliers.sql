WITH priced AS (
    SELECT *, floor(total_amount * 100 + 0.5)::BIGINT AS cents FROM billed_trips WHERE isfinite(total_amount)
),
routes AS (
    SELECT pulocationid, dolocationid,
           list(cents ORDER BY cents)[(count(*) + 3) // 4] AS q1_cents,
           list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS q3_cents,
           greatest(q3_cents - q1_cents, 100) AS spread
    FROM priced
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 10
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, total_amount,
       pulocationid, dolocationid, q1_cents, q3_cents, if(cents > q3_cents, 'high', 'low') AS side
FROM priced JOIN routes USING (pulocationid, dolocationid)
WHERE cents NOT BETWEEN q1_cents - 3 * spread AND q3_cents + 3 * spread
