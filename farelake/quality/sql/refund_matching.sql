-- The n-th refund of a bill pairs with its n-th charge.
WITH numbered AS (
    SELECT day, total_amount,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount))
               AS bill,
           row_number() OVER (PARTITION BY bill, total_amount > 0) AS turn
    FROM all_trips
    WHERE total_amount <> 0
),
records AS (SELECT *, count(*) OVER (PARTITION BY bill, turn) = 2 AS paired FROM numbered)
SELECT day,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS refunds,
       count(*) FILTER (total_amount > 0 AND paired) AS pairs,
       coalesce(sum(total_amount) FILTER (total_amount > 0), 0) AS gross_fare,
       coalesce(sum(total_amount) FILTER (total_amount > 0 AND paired), 0) AS cancelled_fare,
       coalesce(sum(-total_amount) FILTER (total_amount < 0 AND NOT paired), 0) AS unpaired_refunds
FROM records
GROUP BY day
