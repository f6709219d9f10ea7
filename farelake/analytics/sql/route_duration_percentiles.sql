WITH rides AS (SELECT *, floor(duration)::BIGINT AS seconds FROM billed_trips)
SELECT pulocationid, dolocationid, isodow(day) > 5 AS weekend, count(*) AS trips,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM rides
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds BETWEEN 1 AND 10800
GROUP BY 1, 2, 3
