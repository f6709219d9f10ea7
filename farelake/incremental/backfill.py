"""Backfill trip files by month, so that any month can be reprocessed independently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.shape import union_all
from farelake.parallel import run_concurrently
from farelake.plans.cleaning import classify_arrival, zoned_trips
from farelake.plans.silver import ZONED_COLUMNS
from farelake.sources.folder import SourceFolder
from farelake.sources.landing import list_file_months
from farelake.sources.schemas import TRIP_COLUMNS
from farelake.storage.tables import BY_SOURCE_FILE, TableSpec, Warehouse

MONTHLY_BRONZE = TableSpec("bronze", "monthly_trips", TRIP_COLUMNS, BY_SOURCE_FILE)
MONTHLY_SILVER = TableSpec(
    "silver", "monthly_trips", {**ZONED_COLUMNS, "file_month": "string"}, BY_SOURCE_FILE
)


def load_month(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame, month: str
) -> None:
    """Overwrite the bronze and silver partitions for ``month`` from its file, keeping only pickups in that month."""
    bronze = warehouse[MONTHLY_BRONZE]
    bronze.replace_partitions(
        trips.filter((F.col("file_month") == month) & (classify_arrival() == "bronze")),
        [month],
    )
    warehouse[MONTHLY_SILVER].replace_partitions(
        zoned_trips(bronze.read([month]), zones), [month]
    )


def load_months(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame, months: Sequence[str]
) -> None:
    """Run :func:`load_month` concurrently for each of ``months``."""
    for table in (MONTHLY_BRONZE, MONTHLY_SILVER):
        warehouse[table].create_if_absent()
    run_concurrently(
        warehouse.spark,
        [partial(load_month, warehouse, trips, zones, month) for month in set(months)],
    )


def reconcile_monthly_counts(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Return the source, excluded, bronze and silver row counts and the total fare for each file."""
    excluded_counts = [
        F.count_if(F.col("to") == status).alias(f"{status}_rows")
        for status in ("late", "early", "undated")
    ]
    metrics_df = union_all(
        [
            trips.withColumn("to", classify_arrival())
            .groupBy("file_month")
            .agg(F.expr("count(*) AS source_rows"), *excluded_counts),
            warehouse[MONTHLY_BRONZE]
            .read()
            .groupBy("file_month")
            .agg(F.expr("count(*) AS bronze_rows")),
            warehouse[MONTHLY_SILVER]
            .read()
            .groupBy("file_month")
            .agg(
                F.expr("count(*) AS silver_rows"),
                F.expr("sum(total_amount) AS total_fare"),
            ),
        ]
    )
    sums = [
        F.expr(f"nvl(sum({name}), 0) AS {name}")
        for name in metrics_df.drop("file_month").columns
    ]
    return metrics_df.groupBy("file_month").agg(*sums)


def monthly_backfill(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill bronze and silver independently for each of ``months`` and reconcile row counts with the source.

    Returns one row per file. Only trips from the file's own month are loaded, so a month can be reprocessed in
    isolation; the rest are counted as late, early or undated. If ``months`` is omitted, all files are loaded and
    the oldest is then reloaded as an idempotency check.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    trips = sources.trips()
    zones = sources.zone_lookup()
    months_to_load = list_file_months(trips) if months is None else list(months)
    load_months(warehouse, trips, zones, months_to_load)
    if months is None:
        load_months(warehouse, trips, zones, months_to_load[:1])
    return reconcile_monthly_counts(warehouse, trips).filter(
        F.col("file_month").isin(months_to_load)
    )
