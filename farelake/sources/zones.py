"""Read and write the taxi zone CSV, and deduplicate zones by location ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.csv_text import parse_decimal, parse_id, split_record
from farelake.functions.geo import extract_wkt_latitudes, extract_wkt_longitudes
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.shape import conform_to_schema
from farelake.sources.schemas import POINT, ZONE_COLUMNS
from farelake.storage.scratch import ddl

LOOKUP_COLUMNS = ("location_id", "zone", "borough")

# Maps column names to zone CSV headers, in file order.
CSV_HEADER = {
    "the_geom": "Shape Geometry",
    "shape_length": "Shape Length",
    "shape_area": "Shape Area",
    "zone": "Zone",
    "location_id": "Location ID",
    "borough": "Borough",
}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_zone_csv(zones: DataFrame, path: str) -> None:
    zones.select(*CSV_HEADER).toDF(*CSV_HEADER.values()).write.csv(path, **_CSV_DIALECT)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read zone CSVs, matching columns by header. Shape columns are optional; malformed records fail the read."""
    # Use a nullValue that never occurs, so empty fields are still null but a quoted "" stays an empty string.
    reader = spark.read.options(
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
        **_CSV_DIALECT,
    )
    known_headers = {header.lower(): name for name, header in CSV_HEADER.items()}
    column_mapping = {
        header: known_headers.get(header.lower(), header)
        for header in reader.csv(path).columns
    }
    missing_headers = [
        CSV_HEADER[name]
        for name in LOOKUP_COLUMNS
        if name not in column_mapping.values()
    ]
    if missing_headers:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_headers)}")
    schema = ddl(
        {
            header: ZONE_COLUMNS.get(name, "string")
            for header, name in column_mapping.items()
        }
    )
    return conform_to_schema(
        reader.csv(path, schema).toDF(*column_mapping.values()), ZONE_COLUMNS
    )


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Deduplicate by ``location_id``, keeping the row that sorts last by zone name, then borough."""
    return deduplicate_by_key(zones, ["location_id"], ["zone", "borough"])


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Return ``zone`` and ``borough`` per non-null ``location_id``, without reading the large geometry column."""
    return deduplicate_zones(
        zones.select(*LOOKUP_COLUMNS).filter("location_id IS NOT NULL")
    )


def zone_centres(raw_zones: DataFrame) -> DataFrame:
    """Return the centre of the bounding box around all geometries of each ``location_id``."""
    vertices = raw_zones.withColumns(
        {
            "latitude": extract_wkt_latitudes("the_geom"),
            "longitude": extract_wkt_longitudes("the_geom"),
        }
    )
    midpoints = [
        F.expr(f"(min(array_min({axis})) + max(array_max({axis}))) / 2 AS {axis}")
        for axis in POINT
    ]
    return vertices.groupBy("location_id").agg(*midpoints).dropna()


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw CSV ``line``, adding the zone columns and a ``status``.

    The status is ``blank``, ``malformed``, ``header``, ``bad_id`` or ``ok``. Zone columns are populated
    only for ``ok`` lines. A non-numeric length or area becomes null without invalidating the line.
    """
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(CSV_HEADER)
    }
    parsed_fields = {
        **raw_fields,
        "location_id": parse_id(raw_fields["location_id"]),
        "shape_length": parse_decimal(raw_fields["shape_length"]),
        "shape_area": parse_decimal(raw_fields["shape_area"]),
    }
    status = (
        F.when(F.expr("line IS NULL OR line = ''"), "blank")
        .when(F.isnull("_fields"), "malformed")
        .when(raw_fields["location_id"] == CSV_HEADER["location_id"], "header")
        .when(parsed_fields["location_id"].isNull(), "bad_id")
        .otherwise("ok")
    )
    classified = lines.withColumn(
        "_fields", split_record("line", len(CSV_HEADER))
    ).withColumn("status", status)
    is_ok = F.col("status") == "ok"
    return classified.withColumns(
        {name: F.when(is_ok, parsed_fields[name]) for name in ZONE_COLUMNS}
    ).drop("_fields")
