WITH
zone_lookup AS (
    SELECT location_id, zone, borough
    FROM taxi_zones
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY zone DESC NULLS LAST, borough DESC NULLS LAST) = 1
),
export_records AS (
    SELECT [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM zone_csv_lines
    WHERE length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 0
),
exported_zones AS (
    SELECT TRY_CAST(fields[5] AS BIGINT) AS location_id, fields[4] AS zone, fields[6] AS borough
    FROM export_records
    WHERE len(fields) = 6 AND fields[5] SIMILAR TO '[0-9]{1,18}'
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY zone DESC NULLS LAST, borough DESC NULLS LAST) = 1
),
city_entries AS (
    SELECT response_id, fetched_at, position, label,
           if(label SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d', try_strptime(label, '%Y-%m-%dT%H:%M'), NULL) AS hour,
           hourly.temperature_2m[position] AS temperature,
           hourly.precipitation[position] AS precipitation
    FROM (SELECT *, unnest(hourly.time) AS label, generate_subscripts(hourly.time, 1) AS position FROM weather_docs)
),
city_weather AS (
    SELECT hour, temperature, precipitation
    FROM city_entries
    WHERE hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY response_id DESC, position DESC) = 1
),
point_responses AS (
    SELECT response_id, fetched_at, latitude, longitude,
           coalesce(json_type(document) = 'OBJECT', false) AS readable,
           TRY_CAST(document -> '$.hourly.time' AS VARCHAR[]) AS labels,
           [TRY_CAST(item::VARCHAR AS DOUBLE) FOR item IN json_extract(document, '$.hourly.temperature_2m[*]')]
               AS temperatures,
           [TRY_CAST(item::VARCHAR AS DOUBLE) FOR item IN json_extract(document, '$.hourly.precipitation[*]')]
               AS precipitations
    FROM (
        -- DuckDB reads NaN and Infinity as numbers, but they are not valid JSON.
        SELECT *, if(regexp_matches(body, '[\[,:]\s*-?(NaN|Infinity)'), NULL, TRY_CAST(body AS JSON)) AS document
        FROM weather_json
    )
),
point_entries AS (
    SELECT response_id, fetched_at, latitude, longitude, position,
           try_strptime(label, '%Y-%m-%dT%H:%M') AS observation_time,
           temperatures[position] AS temperature,
           precipitations[position] AS precipitation
    FROM (SELECT *, unnest(labels) AS label, generate_subscripts(labels, 1) AS position FROM point_responses)
    WHERE label SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d' AND observation_time IS NOT NULL
),
point_weather AS (
    SELECT latitude, longitude, observation_time,
           any_value(temperature ORDER BY fetched_at DESC, response_id DESC, position DESC) AS temperature,
           any_value(precipitation ORDER BY fetched_at DESC, response_id DESC, position DESC) AS precipitation,
           max(fetched_at) AS last_fetched_at
    FROM point_entries
    GROUP BY ALL
),
all_trips AS (
    SELECT trip.*,
           date_trunc('hour', tpep_pickup_datetime) AS hour,
           date_trunc('day', tpep_pickup_datetime)::TIMESTAMP AS day,
           date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS month,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration,
           pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
           dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone
    FROM taxi_trips trip
    LEFT JOIN zone_lookup pickup ON pickup.location_id = pulocationid
    LEFT JOIN zone_lookup dropoff ON dropoff.location_id = dolocationid
),
billed_trips AS (SELECT * FROM all_trips WHERE total_amount >= 0),
clean_trips AS (SELECT * FROM billed_trips WHERE hour IS NOT NULL AND pickup_borough IS NOT NULL),
clean_january AS (SELECT * FROM clean_trips WHERE month = '2024-01-01'),
trips_per_hour AS (SELECT hour, count(*) AS total_trips FROM billed_trips WHERE hour IS NOT NULL GROUP BY hour),
hourly_metrics AS (
    SELECT hour, count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
           temperature, precipitation
    FROM clean_trips LEFT JOIN city_weather USING (hour)
    GROUP BY ALL
),
complete_january_hours AS (
    SELECT *
    FROM hourly_metrics
    WHERE date_trunc('month', hour) = '2024-01-01'
      AND NOT (isnan(avg_fare) OR isnan(avg_distance) OR isnan(temperature) OR isnan(precipitation))
),
dashboard_boroughs AS (
    SELECT pickup_borough, sum(trips)::BIGINT AS trips
    FROM (SELECT pickup_borough, day, count(*) AS trips, sum(total_amount) AS fare FROM clean_january GROUP BY ALL)
    WHERE NOT isnan(fare)
    GROUP BY ALL
),
quarter_hours AS (
    SELECT range AS hour FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)
),
zone_demand AS (
    SELECT pulocationid, hour, count(total_amount) AS total_trips
    FROM (
        SELECT pulocationid, unnest((SELECT list(hour) FROM quarter_hours)) AS hour
        FROM (SELECT DISTINCT pulocationid FROM billed_trips JOIN quarter_hours USING (hour))
        WHERE pulocationid IS NOT NULL
    )
    LEFT JOIN billed_trips USING (pulocationid, hour)
    GROUP BY ALL
),
borough_demand AS (
    SELECT pickup_borough, hour, count(total_amount) AS total_trips, sum(total_amount) AS total_fare
    FROM (
        SELECT pickup_borough, unnest((SELECT list(hour) FROM quarter_hours)) AS hour
        FROM (SELECT DISTINCT pickup_borough FROM clean_trips JOIN quarter_hours USING (hour))
    )
    LEFT JOIN clean_trips USING (pickup_borough, hour)
    GROUP BY ALL
)
