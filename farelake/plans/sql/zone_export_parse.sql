WITH split AS (
    SELECT line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM zone_csv_lines
),
unquoted AS (
    SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN written] AS fields
    FROM split
),
classified AS (
    SELECT line_no,
           CASE WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 1 OR len(fields) <> 6 THEN 'malformed'
                WHEN fields[5] = 'Location ID' THEN 'header'
                WHEN fields[5] SIMILAR TO '[0-9]{1,18}' THEN 'ok'
                ELSE 'bad_id' END AS status,
           if(status = 'ok', fields, NULL) AS kept
    FROM unquoted
)
SELECT line_no, status, kept[5]::BIGINT AS location_id, kept[4] AS zone, kept[6] AS borough,
       if(kept[2] SIMILAR TO '[-+0-9.eE]+', TRY_CAST(kept[2] AS DOUBLE), NULL) AS shape_length,
       if(kept[3] SIMILAR TO '[-+0-9.eE]+', TRY_CAST(kept[3] AS DOUBLE), NULL) AS shape_area,
       kept[1] AS the_geom
FROM classified
