SELECT latitude, longitude, observation_time, response_id, temperature, precipitation
FROM point_entries
WHERE temperature IS NOT NULL AND precipitation IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY observation_time DESC, fetched_at DESC, response_id DESC, position DESC
)
