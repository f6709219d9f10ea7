WITH usable AS (SELECT * FROM point_responses WHERE readable AND labels IS NOT NULL)
SELECT response_id, 'time' AS list_name, generate_subscripts(labels, 1) - 1 AS list_idx,
       unnest(labels) AS text_value, NULL::DOUBLE AS number_value
FROM usable
UNION ALL
SELECT response_id, 'temperature_2m', generate_subscripts(temperatures, 1) - 1, NULL, unnest(temperatures)
FROM usable
UNION ALL
SELECT response_id, 'precipitation', generate_subscripts(precipitations, 1) - 1, NULL, unnest(precipitations)
FROM usable
