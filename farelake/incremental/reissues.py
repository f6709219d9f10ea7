"""Apply reissued pickup days by overwriting their partitions, and report the row-level changes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.numbers import sum_where
from farelake.operators.shape import union_all
from farelake.parallel import run_concurrently
from farelake.plans.cleaning import IS_BILLED, clean_trips
from farelake.plans.gold import DAILY_COLUMNS, pickup_day, count_and_fare_aggs
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import METER_COLUMNS, PICKUP
from farelake.storage.tables import TableSpec, Warehouse, by_day

REVISED_TRIPS = TableSpec(
    "bronze", "revised_trips", {**METER_COLUMNS, "revision": "int"}, by_day(PICKUP)
)
REVISED_DAILY = TableSpec(
    "gold",
    "revised_daily",
    {**DAILY_COLUMNS, "revision": "int"},
    by_day("day", scattered=False),
)


def get_latest_revisions(reissues: DataFrame) -> dict[str, int]:
    """Map each reissued day, formatted as ``yyyy-MM-dd``, to its latest revision."""
    days = reissues.groupBy("service_day").agg(F.max("revision").alias("revision"))
    return dict(days.selectExpr("string(service_day)", "revision").collect())


def _build_load_ids(revisions: Mapping[str, int]) -> list[str]:
    return [f"{day}_{revision}" for day, revision in revisions.items()]


def _filter_by_revisions(
    reissues: DataFrame, revisions: Mapping[str, int]
) -> DataFrame:
    return reissues.filter(
        F.concat_ws("_", "service_day", "revision").isin(_build_load_ids(revisions))
    )


def _aggregate_daily(trips: DataFrame, zones: DataFrame) -> DataFrame:
    totals = (
        clean_trips(trips, zones)
        .groupBy(pickup_day(), "pickup_borough", "revision")
        .agg(*count_and_fare_aggs())
    )
    # The aggregate is so small that, without a repartition, a single task would write every daily partition.
    return totals.repartition(trips.sparkSession.sparkContext.defaultParallelism, "day")


def write_initial_partitions(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame
) -> None:
    """Write the trips and daily gold tables partitioned by day, so each day can be overwritten independently."""
    original_trips = trips.withColumn("revision", F.lit(None).cast("int"))
    outputs = [
        (REVISED_TRIPS, original_trips),
        (REVISED_DAILY, _aggregate_daily(original_trips, zones)),
    ]
    run_concurrently(
        warehouse.spark,
        [partial(warehouse[table].replace, df) for table, df in outputs],
    )


def apply_reissues(
    warehouse: Warehouse, reissues: DataFrame, zones: DataFrame
) -> list[str]:
    """Overwrite the days for which ``reissues`` has a newer revision than the one applied, and return those days.

    A revision is recorded only after both tables are written, so an interrupted load is reapplied on restart.
    """
    trips_table = warehouse[REVISED_TRIPS]
    daily_table = warehouse[REVISED_DAILY]
    pending = get_latest_revisions(reissues)
    for day, applied_revision in (
        load_id.split("_") for load_id in daily_table.loads()
    ):
        if day in pending and pending[day] <= int(applied_revision):
            del pending[day]
    if pending:
        trips_table.replace_partitions(
            _filter_by_revisions(reissues, pending).filter(
                f"date({PICKUP}) = service_day"
            ),
            pending,
        )
        daily_table.replace_partitions(
            _aggregate_daily(trips_table.read(pending), zones),
            pending,
            _build_load_ids(pending),
        )
    return sorted(pending)


def reissued_days_replace(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite reissued days and refresh the daily gold table for those days only.

    If either table is missing, both are first built from the original files.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    zones = sources.zone_lookup()
    if not (warehouse[REVISED_TRIPS].exists() and warehouse[REVISED_DAILY].exists()):
        write_initial_partitions(warehouse, sources.trips(), zones)
    apply_reissues(warehouse, sources.read("trip_reissues"), zones)
    return warehouse[REVISED_DAILY].read()


def count_reissue_changes(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added rows for the latest revision of each reissued day.

    A single aggregation counts each distinct record in both versions. Duplicates are therefore
    compared by count, which avoids a many-to-many join.
    """
    latest_revisions = get_latest_revisions(reissues)
    days = [F.lit(day).cast("date") for day in latest_revisions]
    old_trips = trips.selectExpr(
        *METER_COLUMNS, f"date({PICKUP}) AS service_day", "true AS is_old"
    )
    new_trips = _filter_by_revisions(reissues, latest_revisions).selectExpr(
        "*", f"date({PICKUP}) = service_day AS is_new"
    )
    record_counts = (
        union_all([old_trips.filter(F.col("service_day").isin(days)), new_trips])
        .groupBy("service_day", *METER_COLUMNS)
        .agg(
            F.expr("max(revision) AS revision"),
            F.expr("count_if(is_old) AS old"),
            F.expr("count_if(is_new) AS new"),
        )
    )
    return record_counts.groupBy("service_day").agg(
        F.expr("max(revision) AS revision"),
        F.expr("sum(old) AS old_rows"),
        F.expr("sum(new) AS new_rows"),
        F.expr("sum(least(old, new)) AS unchanged"),
        F.expr("sum(old - least(old, new)) AS removed"),
        F.expr("sum(new - least(old, new)) AS added"),
        *(
            sum_where(
                F.expr(f"{side} * total_amount"), F.expr(f"{side} > 0 AND {IS_BILLED}")
            ).alias(f"{side}_fare")
            for side in ("old", "new")
        ),
    )


def reissue_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the changes in each reissued day before it overwrites the stored day.

    Returns one row per reissued day. Records have no primary key, so an update counts as both removed and added.
    """
    sources = SourceFolder(spark, source_dir)
    return count_reissue_changes(sources.trips(), sources.read("trip_reissues"))
