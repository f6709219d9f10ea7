SELECT parent_id, list_idx,
       if(label.value SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d', try_strptime(label.value, '%Y-%m-%dT%H:%M'), NULL)
           AS observation_time,
       degrees.value AS temperature,
       millimetres.value AS precipitation
FROM weather_times label
LEFT JOIN weather_temperatures degrees USING (parent_id, list_idx)
LEFT JOIN weather_precipitations millimetres USING (parent_id, list_idx)
