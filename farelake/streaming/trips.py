"""Row-level trip streams: bronze ingestion, silver enrichment and deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import day_start
from farelake.operators.dedup import ROW_HASH, append_unseen
from farelake.operators.shape import union_all
from farelake.plans import silver
from farelake.plans.cleaning import classify_arrival
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import METER_COLUMNS, PICKUP, TRIP_COLUMNS
from farelake.storage.tables import (
    BY_SOURCE_FILE,
    TableSpec,
    Warehouse,
    by_day,
    by_month,
)
from farelake.streaming.sinks import AVAILABLE_NOW, Pace, append_to, for_each_batch

BRONZE_TRIPS = TableSpec("bronze", "streamed_trips", TRIP_COLUMNS, BY_SOURCE_FILE)
QUARANTINED_TRIPS = TableSpec(
    "quarantine", "stray_trips", {**TRIP_COLUMNS, "reason": "string"}, BY_SOURCE_FILE
)
SILVER_TRIPS = TableSpec("silver", "streamed_trips", silver.COLUMNS, by_month(PICKUP))
DISTINCT_TRIPS = TableSpec(
    "bronze", "distinct_trips", {**METER_COLUMNS, ROW_HASH: "bigint"}, by_day(PICKUP)
)


def stream_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each trip exactly once: into bronze if it falls in its file's month, else into quarantine with a reason.

    Returns counts of stored rows and negative distances per destination, file and pickup day.
    """
    warehouse = Warehouse(spark, root)
    bronze = warehouse[BRONZE_TRIPS]
    quarantine = warehouse[QUARANTINED_TRIPS]
    trips_df = pace.read(SourceFolder(spark, source_dir), "taxi_trips").withColumn(
        "reason", classify_arrival()
    )
    in_month = F.col("reason") == "bronze"
    pace.run(
        [
            append_to(bronze, trips_df.filter(in_month)),
            append_to(quarantine, trips_df.filter(~in_month)),
        ]
    )
    return (
        union_all([bronze.read(), quarantine.read()])
        .groupBy(
            F.expr("nvl(reason, 'bronze') AS destination"),
            "file_month",
            day_start(PICKUP).alias("day"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(trip_distance < 0) AS negative_distances"),
        )
    )


def stream_silver_enrich(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming trips, enrich them with zones and weather, and append them to silver.

    Returns the stored table. The lookup tables are static snapshots from when the stream starts.
    """
    sources = SourceFolder(spark, source_dir)
    table = Warehouse(spark, root)[SILVER_TRIPS]
    enriched_df = silver.enrich(
        pace.read(sources, "taxi_trips"), sources.zone_lookup(), sources.city_weather()
    )
    pace.run([append_to(table, enriched_df)])
    return table.read()


def stream_trip_dedup(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming trips, regardless of how often or how late the source redelivers them.

    Records are duplicates if all their meter columns match, so a refund is not a duplicate of its charge.
    Returns the stored table, which also serves as the deduplication state.
    """
    table = Warehouse(spark, root)[DISTINCT_TRIPS]
    trips_df = pace.read(SourceFolder(spark, source_dir), "taxi_trips").select(
        *METER_COLUMNS
    )
    pace.run([for_each_batch(table, trips_df, partial(append_unseen, table))])
    return table.create_if_absent().read().drop(ROW_HASH)
