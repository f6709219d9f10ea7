WITH RECURSIVE flows AS (
    SELECT month, pulocationid, dolocationid, count(*) AS trips
    FROM billed_trips
    WHERE month IS NOT NULL AND pulocationid <> dolocationid
    GROUP BY ALL
),
ties AS (
    SELECT month, pulocationid AS location_id, first(dolocationid ORDER BY trips DESC, dolocationid) AS main_destination
    FROM flows
    GROUP BY ALL
),
neighbours (month, member, neighbour) AS (
    SELECT month, location_id, main_destination FROM ties UNION SELECT month, main_destination, location_id FROM ties
),
reached AS (
    SELECT DISTINCT month, location_id, location_id AS member
    FROM (SELECT month, unnest([pulocationid, dolocationid]) AS location_id FROM flows)
    UNION
    SELECT month, location_id, neighbour FROM reached JOIN neighbours USING (month, member)
)
SELECT month, location_id, main_destination, min(member) AS area_id, count(*) AS area_zones
FROM reached LEFT JOIN ties USING (month, location_id)
GROUP BY ALL
