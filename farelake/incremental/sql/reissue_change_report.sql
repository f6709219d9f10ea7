WITH latest AS (SELECT service_day, max(revision) AS revision FROM trip_reissues GROUP BY service_day),
earlier AS (SELECT tpep_pickup_datetime::DATE AS day, * EXCLUDE (file_month) FROM taxi_trips),
later AS (
    SELECT service_day AS day, * EXCLUDE (service_day, revision)
    FROM trip_reissues SEMI JOIN latest USING (service_day, revision)
    WHERE tpep_pickup_datetime::DATE = service_day
),
kept AS (SELECT * FROM earlier INTERSECT ALL SELECT * FROM later),
figures AS (
    SELECT *,
           (SELECT count(*) FROM earlier WHERE day = service_day) AS old_rows,
           (SELECT count(*) FROM later WHERE day = service_day) AS new_rows,
           (SELECT count(*) FROM kept WHERE day = service_day) AS unchanged,
           (SELECT coalesce(sum(total_amount), 0) FROM earlier WHERE day = service_day AND total_amount >= 0)
               AS old_fare,
           (SELECT coalesce(sum(total_amount), 0) FROM later WHERE day = service_day AND total_amount >= 0)
               AS new_fare
    FROM latest
)
SELECT service_day, revision, old_rows, new_rows, unchanged,
       old_rows - unchanged AS removed, new_rows - unchanged AS added, old_fare, new_fare
FROM figures
