"""Geospatial expressions for coordinates in degrees and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_MILE = 1609.344

_NUMBER = r"([-+]?[0-9.]++(?:[eE][-+]?\d++)?)"
_VERTEX = rf"{_NUMBER}\s++{_NUMBER}"


def extract_wkt_longitudes(wkt: ColumnOrName) -> Column:
    """Extract the longitude of every vertex in a well-known text (WKT) geometry."""
    return F.regexp_extract_all(wkt, F.lit(_VERTEX), 1).try_cast("array<double>")


def extract_wkt_latitudes(wkt: ColumnOrName) -> Column:
    """Extract the latitude of every vertex in a well-known text (WKT) geometry."""
    return F.regexp_extract_all(wkt, F.lit(_VERTEX), 2).try_cast("array<double>")


def great_circle_metres(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the distance in metres using the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(as_column(latitude_b) - as_column(latitude_a)) / 2)
    sin_half_dlon = F.sin(
        F.radians(as_column(longitude_b) - as_column(longitude_a)) / 2
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude_a))
        * F.cos(F.radians(latitude_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_METRES
    )
