"""Idempotent ingestion of unfiltered source files into the landing area."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.periods import Period
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, TRIP_COLUMNS
from farelake.sources.weather import write_weather_documents
from farelake.sources.zones import write_zone_csv
from farelake.storage.files import Ledger
from farelake.storage.tables import BY_SOURCE_FILE, TableSpec, Warehouse, by_month

LANDED_TRIPS = TableSpec(
    "landing", "trips", TRIP_COLUMNS, BY_SOURCE_FILE, subfolders=by_month(PICKUP)
)


def list_file_months(trips: DataFrame, known: Collection[str] = ()) -> list[str]:
    """Return the sorted distinct ``file_month`` values in ``trips``, excluding those in ``known``.

    Each known month gets its own filter so that the scan can skip it using Parquet statistics.
    """
    for month in known:
        trips = trips.filter(F.col("file_month") != month)
    return sorted(
        row.file_month for row in trips.select("file_month").distinct().collect()
    )


def land_trips(
    warehouse: Warehouse, trips: DataFrame, months: Sequence[str]
) -> list[str]:
    """Land any of ``months`` not yet loaded in a single pass, and return the newly landed months.

    A month only counts as landed once its write is committed, so an interrupted load is redone on the next run.
    """
    table = warehouse[LANDED_TRIPS]
    pending_months = sorted(set(months) - set(table.loads()))
    if pending_months:
        table.replace_partitions(
            trips.filter(F.col("file_month").isin(pending_months)), loads=pending_months
        )
    return pending_months


def read_landed_trips(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Read committed trips from the landing area, optionally filtered to pickups in ``period``."""
    return warehouse[LANDED_TRIPS].create_if_absent().read(period=period)


def land_zones(warehouse: Warehouse, zones: DataFrame, delivery: str = "first") -> str:
    """Write a zone list ``delivery`` as CSV unless it is already landed, and return its path."""
    return _land_once(
        warehouse.path("landing", "zones_csv"), delivery, zones, write_zone_csv
    )


def land_weather(warehouse: Warehouse, documents: DataFrame, delivery: str) -> str:
    """Write a ``delivery`` of city weather responses as JSON unless it is already landed, and return its path."""
    return _land_once(
        warehouse.path("landing", "weather_json"),
        delivery,
        documents,
        write_weather_documents,
    )


def _land_once(
    base_path: str,
    delivery: str,
    df: DataFrame,
    write: Callable[[DataFrame, str], None],
) -> str:
    """Land ``delivery`` idempotently and return its path.

    Each attempt writes to a new folder and is recorded in the ledger only if it succeeds.
    """
    folder = f"{base_path}/{quote(delivery, safe='')}"
    ledger = Ledger(df.sparkSession, folder)
    if not ledger.names():
        attempt_id = uuid.uuid4().hex
        write(df, f"{folder}/{attempt_id}")
        ledger.record(attempt_id)
    return f"{folder}/{ledger.names()[0]}"


def land_trip_files_once(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Land the oldest trip file, then run an incremental load of all files that skips those already landed.

    Returns per-file statistics from the landing area, including whether the second run landed or skipped the file.
    """
    warehouse = Warehouse(spark, root)
    trips = SourceFolder(spark, source_dir).trips()
    months = list_file_months(trips)
    land_trips(warehouse, trips, months[:1])
    second_run_months = land_trips(warehouse, trips, months)
    return (
        read_landed_trips(warehouse)
        .groupBy("file_month")
        .agg(
            F.when(F.col("file_month").isin(second_run_months), "landed")
            .otherwise("skipped")
            .alias("second_run"),
            F.count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
