WITH compared AS (
    SELECT *,
           avg(total_trips) OVER peers AS expected,
           (total_trips - expected) / sqrt(greatest(var_pop(total_trips) OVER peers, expected, 1)) AS score
    FROM zone_demand
    WINDOW peers AS (
        PARTITION BY pulocationid, isodow(hour), hour(hour)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
-- The margin keeps a score of exactly 4 that rounding has pushed just below it.
SELECT * FROM compared WHERE abs(score) >= 4 - 1e-12
