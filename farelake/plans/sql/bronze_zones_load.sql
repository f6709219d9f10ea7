SELECT location_id, zone, borough, shape_length, shape_area, the_geom
FROM taxi_zones
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_id
    ORDER BY zone DESC, borough DESC, shape_length DESC, shape_area DESC, the_geom DESC
)
