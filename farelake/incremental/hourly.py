"""Update the hourly gold table incrementally, one file at a time, without rereading earlier files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans.cleaning import clean_trips
from farelake.plans.gold import pickup_hour, count_and_fare_aggs
from farelake.sources.folder import SourceFolder
from farelake.sources.landing import list_file_months
from farelake.storage.tables import TableSpec, Warehouse, by_month

# Averages are not additive, so the table stores the underlying sums and counts.
_SUM_COLUMNS = {
    "total_trips": "bigint",
    "total_fare": "double",
    "total_distance": "double",
    "measured_trips": "bigint",
    "files": "bigint",
}
HOURLY_SUMS = TableSpec(
    "gold",
    "hourly_sums",
    {"hour": "timestamp_ntz", **_SUM_COLUMNS, "last_file_month": "string"},
    by_month("hour"),
    ("hour",),
)


def merge_file(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame, month: str
) -> bool:
    """Merge the file for ``month`` into the hourly aggregates. Return False if it was already merged."""
    hourly_df = (
        clean_trips(trips.filter(F.col("file_month") == month), zones)
        .groupBy(pickup_hour())
        .agg(
            *count_and_fare_aggs(),
            F.sum("trip_distance").alias("total_distance"),
            F.count("trip_distance").alias("measured_trips"),
            F.lit(1).alias("files"),
            F.lit(month).alias("last_file_month"),
        )
    )
    return warehouse[HOURLY_SUMS].merge(hourly_df, _sum_by_hour, load_id=month)


def _sum_by_hour(hours: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return hours.groupBy("hour").agg(
        *sums, F.max("last_file_month").alias("last_file_month")
    )


def read_merged_hourly_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the hourly metrics for all files merged so far."""
    return (
        warehouse[HOURLY_SUMS]
        .create_if_absent()
        .read()
        .selectExpr(
            "hour",
            "total_trips",
            "total_fare / total_trips AS avg_fare",
            "try_divide(total_distance, measured_trips) AS avg_distance",
            "files",
            "last_file_month",
        )
    )


def gold_hourly_merge(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Merge monthly files sequentially into the hourly gold table, adding late-arriving trips to existing hours.

    ``months`` defaults to the files that have not been merged yet. The latest file is submitted twice
    to simulate a retry; the merge is idempotent, so it is counted only once.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    trips = sources.trips()
    zones = sources.zone_lookup()
    pending_months = (
        list_file_months(trips, known=warehouse[HOURLY_SUMS].loads())
        if months is None
        else sorted(months)
    )
    for month in pending_months + pending_months[-1:]:
        merge_file(warehouse, trips, zones, month)
    return read_merged_hourly_metrics(warehouse)
