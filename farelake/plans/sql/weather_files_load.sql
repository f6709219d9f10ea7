SELECT latitude, longitude, observation_time, temperature, precipitation, fetched_at
FROM point_entries
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, observation_time ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
