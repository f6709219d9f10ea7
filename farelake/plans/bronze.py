"""Bronze layer: source data loaded into typed tables, with quality checks but no cleaning."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.nested import POSITION, explode_to_child_table
from farelake.operators.shape import union_all
from farelake.parallel import run_concurrently
from farelake.periods import JANUARY_2024, Period
from farelake.plans.table_checks import (
    record_checks,
    replace_and_check,
    trip_checks,
    zone_checks,
)
from farelake.sources import landing
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import (
    PICKUP,
    RESPONSE_COLUMNS,
    TRIP_COLUMNS,
    WEATHER_LISTS,
    ZONE_COLUMNS,
)
from farelake.sources.weather import INVALID_RESPONSE_COLUMNS, parse_responses
from farelake.sources.zones import deduplicate_zones, parse_zone_lines, read_zone_csv
from farelake.storage.scratch import cached
from farelake.storage.tables import TableSpec, Warehouse, by_month


def _child_table_specs(prefix: str) -> dict[str, TableSpec]:
    """Build a child table spec for each hourly array in a weather response."""
    key_schema = {"response_id": "bigint", POSITION: "bigint"}
    return {
        name: TableSpec(
            "bronze",
            f"{prefix}_{name.removesuffix('_2m')}",
            {**key_schema, "value": dtype},
        )
        for name, dtype in WEATHER_LISTS.items()
    }


TRIPS = TableSpec("bronze", "trips", TRIP_COLUMNS, by_month(PICKUP))
ZONES = TableSpec("bronze", "zones", ZONE_COLUMNS)
CITY_WEATHER_LISTS = _child_table_specs("weather")
POINT_WEATHER = TableSpec("bronze", "point_weather", RESPONSE_COLUMNS)
POINT_WEATHER_LISTS = _child_table_specs("point_weather")
ZONE_EXPORT = TableSpec("bronze", "zone_export", {"line_no": "bigint", **ZONE_COLUMNS})
INVALID_RESPONSES = TableSpec(
    "quarantine", "weather_responses", INVALID_RESPONSE_COLUMNS
)
INVALID_ZONE_LINES = TableSpec(
    "quarantine",
    "zone_lines",
    {"line_no": "bigint", "line": "string", "reason": "string"},
)


def load_trips(warehouse: Warehouse, trips: DataFrame, period: Period) -> None:
    """Overwrite bronze trips with pickups in ``period``; source files also contain trips from other months."""
    replace_and_check(
        warehouse, TRIPS, trips.filter(period.contains(PICKUP)), trip_checks("bronze")
    )


def load_zones(warehouse: Warehouse, zones: DataFrame) -> None:
    warehouse[ZONES].replace(deduplicate_zones(zones))
    record_checks(warehouse, ZONES, zone_checks("bronze"))


def load_city_weather(warehouse: Warehouse, documents: DataFrame) -> None:
    run_concurrently(
        warehouse.spark, _child_table_writers(warehouse, documents, CITY_WEATHER_LISTS)
    )


def load_point_weather(warehouse: Warehouse, responses: DataFrame) -> None:
    """Parse ``responses`` once, overwrite the parent and child tables with valid ones and quarantine the rest."""
    with cached(parse_responses(responses)) as parsed:
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    warehouse[POINT_WEATHER].replace, parsed.filter("problem IS NULL")
                ),
                partial(
                    warehouse[INVALID_RESPONSES].replace,
                    parsed.filter("problem IS NOT NULL"),
                ),
                *_child_table_writers(warehouse, parsed, POINT_WEATHER_LISTS),
            ],
        )


def _child_table_writers(
    warehouse: Warehouse, parent_df: DataFrame, tables: Mapping[str, TableSpec]
) -> list[Callable]:
    return [
        partial(
            warehouse[table].replace,
            explode_to_child_table(parent_df, "response_id", f"hourly.{name}"),
        )
        for name, table in tables.items()
    ]


def load_zone_export(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write valid zone export lines, quarantine invalid ones, and return all lines with their status."""
    parsed = parse_zone_lines(lines)
    invalid_lines = parsed.filter(
        "status IN ('malformed', 'bad_id')"
    ).withColumnRenamed("status", "reason")
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse[ZONE_EXPORT].replace, parsed.filter("status = 'ok'")),
            partial(warehouse[INVALID_ZONE_LINES].replace, invalid_lines),
        ],
    )
    return parsed.select("line_no", "status", *ZONE_COLUMNS)


def bronze_trips_load(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Land the trip files, load the period's pickups into bronze and count negative distances.

    Returns the stored table with all columns. Trips are filtered by pickup time regardless of source file.
    Duplicates and invalid values are left to downstream layers.
    """
    warehouse = Warehouse(spark, root)
    trips = SourceFolder(spark, source_dir).trips()
    landing.land_trips(
        warehouse,
        trips,
        landing.list_file_months(trips, warehouse[landing.LANDED_TRIPS].loads()),
    )
    load_trips(warehouse, landing.read_landed_trips(warehouse, period), period)
    return warehouse[TRIPS].read()


def bronze_zones_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Land the zone list as CSV, load it into bronze deduplicated by id and check that ids are unique.

    Returns the stored table. Rows with a null id are also deduplicated to a single row.
    """
    warehouse = Warehouse(spark, root)
    csv_path = landing.land_zones(
        warehouse, SourceFolder(spark, source_dir).read("taxi_zones")
    )
    load_zones(warehouse, read_zone_csv(spark, csv_path))
    return warehouse[ZONES].read()


def bronze_weather_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Load raw JSON weather responses into bronze as a parent table and one child table per array.

    Returns the union of all three child tables. Invalid responses are quarantined.
    """
    warehouse = Warehouse(spark, root)
    load_point_weather(warehouse, SourceFolder(spark, source_dir).read("weather_json"))
    elements = union_all(
        warehouse[table]
        .read()
        .withColumn("list_name", F.lit(name))
        .withColumnRenamed(
            "value", "text_value" if WEATHER_LISTS[name] == "string" else "number_value"
        )
        for name, table in POINT_WEATHER_LISTS.items()
    )
    return elements.select(
        "response_id", "list_name", POSITION, "text_value", "number_value"
    )


def zone_export_parse(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Parse raw zone export lines into typed rows and quarantine invalid lines with a rejection reason.

    Returns one row per line; see :func:`farelake.sources.zones.parse_zone_lines` for the ``status`` values.
    """
    return load_zone_export(
        Warehouse(spark, root), SourceFolder(spark, source_dir).read("zone_csv_lines")
    )
