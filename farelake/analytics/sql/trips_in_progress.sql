WITH rides AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS since, date_trunc('second', tpep_dropoff_datetime) AS until
    FROM billed_trips
    WHERE until > since AND until <= since + INTERVAL 24 HOURS
),
pieces AS (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour FROM rides),
steps (moment, step) AS (
    SELECT since, 1 FROM rides UNION ALL SELECT until, -1 FROM rides UNION ALL SELECT hour, 0 FROM pieces
),
peaks AS (
    SELECT date_trunc('hour', moment) AS hour, max(running)::BIGINT AS peak_trips
    FROM (SELECT moment, sum(step) OVER (ORDER BY moment) AS running FROM steps)
    GROUP BY ALL
)
SELECT hour, count(*) AS active_trips,
       sum(date_diff('second', greatest(since, hour), least(until, hour + INTERVAL 1 HOUR)))::BIGINT
           AS occupied_seconds,
       peak_trips
FROM pieces JOIN peaks USING (hour)
GROUP BY hour, peak_trips
