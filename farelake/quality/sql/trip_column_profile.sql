WITH numbers AS (
    SELECT file_month, passenger_count::DOUBLE AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    FROM taxi_trips
),
cells AS (
    SELECT file_month, column_name, if(isnan(raw), NULL, raw + 0.0) AS value
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
)
SELECT file_month, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS missing_count,
       count(*) FILTER (value < 0) AS negative_count,
       count(*) FILTER (value = 0) AS zero_count,
       count(DISTINCT value) AS distinct_count,
       min(value) AS min_value,
       max(value) AS max_value
FROM cells
GROUP BY ALL
