"""Streaming sliding-window demand and sessionization per pickup zone.

Each micro-batch is first pre-aggregated by zone and time bucket, using map-side partial aggregation.
This limits skew: even the busiest zone then has at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import window_start
from farelake.operators.series import merge_intervals
from farelake.plans.cleaning import filter_billed
from farelake.plans.gold import count_and_fare_aggs
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP
from farelake.storage.tables import TableSpec, Warehouse, by_day
from farelake.streaming.sinks import AVAILABLE_NOW, Pace, merge_batches_into

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"
SESSION_GAP = "30 minutes"

_TOTALS = {"total_trips": "bigint", "total_fare": "double"}
_WINDOW_KEY = {
    "pulocationid": "bigint",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
}

SLIDING_DEMAND = TableSpec(
    "gold", "sliding_zone_demand", {**_WINDOW_KEY, **_TOTALS}, by_day("window_start")
)
# Sessions are stored split at midnight, so a micro-batch rewrites only its own day partitions even for long sessions.
BUSY_SPELLS = TableSpec(
    "gold",
    "zone_busy_spells",
    {
        "pulocationid": "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        **_TOTALS,
    },
    by_day("first_pickup"),
)


def _pickups(sources: SourceFolder, pace: Pace) -> DataFrame:
    trips_df = filter_billed(pace.read(sources, "taxi_trips"), PICKUP, "pulocationid")
    return trips_df.select("pulocationid", PICKUP, "total_amount")


def sliding_demand(pickups: DataFrame) -> DataFrame:
    """Aggregate by zone and sliding window. Each 15-minute bucket, rather than each trip, expands to four windows."""
    buckets_df = pickups.groupBy(
        "pulocationid", window_start(PICKUP, WINDOW_STEP).alias("step")
    ).agg(*count_and_fare_aggs())
    windowed_df = buckets_df.select(
        "pulocationid", F.window("step", WINDOW_LENGTH, WINDOW_STEP), *_TOTALS
    )
    return _sum_window_totals(
        windowed_df.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )
    )


def _sum_window_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )


def stream_sliding_zone_demand(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain trip count and revenue per pickup zone over a one-hour window that slides every 15 minutes.

    Returns one row per zone and window with billed trips. The window start is inclusive and the end is exclusive.
    """
    table = Warehouse(spark, root)[SLIDING_DEMAND]
    pace.run(
        [
            merge_batches_into(
                table,
                _pickups(SourceFolder(spark, source_dir), pace),
                sliding_demand,
                _sum_window_totals,
            )
        ]
    )
    return table.create_if_absent().read()


def busy_spells(pickups: DataFrame) -> DataFrame:
    """Sessionize pickups per zone and day. A bucket as long as the session gap cannot contain a session boundary."""
    buckets_df = pickups.groupBy("pulocationid", window_start(PICKUP, SESSION_GAP)).agg(
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        *count_and_fare_aggs(),
    )
    return _merge_spells_within_days(buckets_df)


def _merge_spells_within_days(spells: DataFrame) -> DataFrame:
    with_day_df = spells.select(
        *BUSY_SPELLS.columns, F.col("first_pickup").cast("date").alias("day")
    )
    return merge_intervals(
        with_day_df, ["pulocationid", "day"], "first_pickup", "last_pickup", SESSION_GAP
    ).drop("day")


def _merge_spells_across_days(spells: DataFrame) -> DataFrame:
    """Merge sessions across day boundaries. Only those near midnight qualify, at most two per zone and day."""
    gap = f"INTERVAL {SESSION_GAP}"
    is_near_midnight = F.expr(f"date(first_pickup - {gap}) < date(last_pickup + {gap})")
    merged_df = merge_intervals(
        spells.filter(is_near_midnight),
        ["pulocationid"],
        "first_pickup",
        "last_pickup",
        SESSION_GAP,
    )
    return spells.filter(~is_near_midnight).unionByName(merged_df)


def stream_zone_busy_spells(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each zone's sessions of pickups at most 30 minutes apart. A late trip can merge two stored sessions.

    Returns one row per session. Gaps between sessions indicate inactivity or missing data.
    """
    table = Warehouse(spark, root)[BUSY_SPELLS]
    pickups_df = _pickups(SourceFolder(spark, source_dir), pace)
    pace.run(
        [merge_batches_into(table, pickups_df, busy_spells, _merge_spells_within_days)]
    )
    return _merge_spells_across_days(table.create_if_absent().read())
