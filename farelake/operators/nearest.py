"""Exact geospatial nearest-neighbour search using equi-joins on a grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import EARTH_RADIUS_METRES, great_circle_metres
from farelake.functions.numbers import is_finite
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import materialize

# Grid cells are cubes with sides of 2^level metres. One cell at the coarsest level covers the whole globe.
FINEST_LEVEL, COARSEST_LEVEL = 5, 25


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    """Add non-negative ``x``, ``y`` and ``z`` in metres, which avoid edge cases at the poles and antimeridian."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    valid_df = df.filter(is_finite("latitude") & is_finite("longitude"))
    return valid_df.withColumns(
        {axis: (value + 1) * EARTH_RADIUS_METRES for axis, value in unit_vector.items()}
    )


def _with_grid_cells(df: DataFrame) -> DataFrame:
    """Explode each row into one row per grid level, with the cell that contains it."""
    exploded = df.withColumn(
        "level", F.expr(f"explode(sequence({FINEST_LEVEL}, {COARSEST_LEVEL}))")
    )
    return exploded.withColumns(
        {f"cube_{axis}": F.expr(f"shiftright(floor({axis}), level)") for axis in "xyz"}
    )


def find_nearest_point(places: DataFrame, key: str, points: DataFrame) -> DataFrame:
    """Return the ``latitude`` and ``longitude`` of the nearest of ``points`` for each ``key`` in ``places``.

    Distances are floored to whole metres, with ties broken by lowest latitude, then longitude. Both
    coordinates are null if there are no points.

    One representative point per cell gives an upper bound on each place's nearest-neighbour distance.
    The place is then compared only with points in the cells within that radius (at most eight).
    """
    cell_keys = ["level", "cube_x", "cube_y", "cube_z"]
    distance_metres = F.floor(
        great_circle_metres(
            "place_latitude", "place_longitude", "latitude", "longitude"
        )
    )
    places = _with_cartesian_coords(places).withColumnsRenamed(
        {"latitude": "place_latitude", "longitude": "place_longitude"}
    )
    point_cells = _with_grid_cells(
        _with_cartesian_coords(points.select("latitude", "longitude").distinct())
    ).drop(*"xyz")

    representatives = point_cells.groupBy(*cell_keys).agg(
        F.expr("min(struct(latitude, longitude)) AS point")
    )
    places_with_radius = (
        lookup_join(
            representatives.select(*cell_keys, "point.*"),
            _with_grid_cells(places),
            cell_keys,
            "inner",
        )
        .groupBy(*places.columns)
        .agg((F.min(distance_metres) + 2).alias("radius"))
    )
    level_expr = f"int(least(greatest(ceil(log2(2 * radius)), {FINEST_LEVEL}), {COARSEST_LEVEL}))"
    search_cells = places_with_radius.withColumn("level", F.expr(level_expr))
    for axis in "xyz":
        bounds = f"shiftright(floor({axis} - radius), level), shiftright(floor({axis} + radius), level)"
        search_cells = search_cells.withColumn(
            f"cube_{axis}", F.expr(f"explode(sequence({bounds}))")
        )

    candidates = lookup_join(point_cells, materialize(search_cells), cell_keys, "inner")
    nearest = candidates.groupBy(key).agg(
        F.min(F.struct(distance_metres, "latitude", "longitude")).alias("point")
    )
    return (
        places.select(key)
        .join(nearest, key, "left")
        .select(key, "point.latitude", "point.longitude")
    )
