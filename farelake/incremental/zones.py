"""Upsert a new zone export into the zones table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.checks import require_passed
from farelake.operators.lookup import lookup_join
from farelake.parallel import run_concurrently
from farelake.plans.bronze import ZONE_EXPORT, load_zone_export
from farelake.plans.cleaning import filter_billed
from farelake.plans.gold import pickup_month, count_and_fare_aggs
from farelake.plans.table_checks import record_checks, zone_checks
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP
from farelake.sources.zones import parse_zone_lines, zone_lookup
from farelake.storage.tables import TableSpec, Warehouse

CURRENT_ZONES = TableSpec(
    "silver", "zones", {"location_id": "bigint", "zone": "string", "borough": "string"}
)
ZONE_CHANGES = TableSpec(
    "silver",
    "zone_changes",
    {
        "location_id": "bigint",
        **dict.fromkeys(
            ("change", "zone", "borough", "old_zone", "old_borough"), "string"
        ),
    },
)


def compare_zones(existing_zones: DataFrame, exported_zones: DataFrame) -> DataFrame:
    """Return the ``change`` type and the names before and after the merge for each ID in either lookup."""
    old = existing_zones.selectExpr("location_id", "struct(zone, borough) AS old")
    new = exported_zones.selectExpr("location_id", "struct(zone, borough) AS new")
    return old.join(new, "location_id", "full").selectExpr(
        "location_id",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'absent'
                WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS change""",
        "nvl(new, old).zone AS zone",
        "nvl(new, old).borough AS borough",
        "old.zone AS old_zone",
        "old.borough AS old_borough",
    )


def merge_zone_export(warehouse: Warehouse) -> DataFrame:
    """Upsert the bronze zone export into the zones table and return the changes.

    Zones missing from the export are retained because historical trips reference them.
    """
    zones_table = warehouse[CURRENT_ZONES]
    changes_table = warehouse[ZONE_CHANGES]
    changes_table.replace(
        compare_zones(zones_table.read(), zone_lookup(warehouse[ZONE_EXPORT].read()))
    )
    zones_table.replace(changes_table.read())
    require_passed(record_checks(warehouse, CURRENT_ZONES, zone_checks("silver")))
    return changes_table.read()


def zones_upsert(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the new zone export and report the changes and the number of affected trips.

    Returns one row per ID, where ``change`` is ``inserted``, ``updated``, ``unchanged`` or ``absent``
    (missing from the export).
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    loads = [partial(load_zone_export, warehouse, sources.read("zone_csv_lines"))]
    if not warehouse[CURRENT_ZONES].exists():
        loads.append(partial(warehouse[CURRENT_ZONES].replace, sources.zone_lookup()))
    run_concurrently(spark, loads)
    trip_counts = (
        sources.trips()
        .groupBy(F.col("pulocationid").alias("location_id"))
        .agg(F.count("*").alias("trips"))
    )
    return (
        merge_zone_export(warehouse)
        .join(trip_counts, "location_id", "left")
        .fillna({"trips": 0})
    )


def compute_reassigned_revenue(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate by month the billed trips that zone ``changes`` reassign to another borough.

    A null borough means the trips are excluded from silver.
    """
    reassigned_zones = changes.filter("borough IS DISTINCT FROM old_borough")
    boroughs = reassigned_zones.selectExpr(
        "location_id AS pulocationid", "old_borough", "borough AS new_borough"
    )
    totals = (
        filter_billed(trips, PICKUP)
        .groupBy(pickup_month(), "pulocationid")
        .agg(*count_and_fare_aggs())
    )
    return (
        lookup_join(totals, boroughs, "pulocationid", "inner")
        .groupBy("month", "old_borough", "new_borough")
        .agg(
            F.count("*").alias("zones"),
            *(F.sum(name).alias(name) for name in ("total_trips", "total_fare")),
        )
    )


def zone_export_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview how merging the new zone export would shift trips and revenue between boroughs.

    Returns one row per pickup month, old borough and new borough.
    """
    sources = SourceFolder(spark, source_dir)
    exported_zones = zone_lookup(parse_zone_lines(sources.read("zone_csv_lines")))
    return compute_reassigned_revenue(
        sources.trips(), compare_zones(sources.zone_lookup(), exported_zones)
    )
