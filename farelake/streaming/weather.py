"""Track the latest weather per point from raw responses that arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.incremental.weather import QUARANTINE_COLUMNS, load_responses
from farelake.operators.dedup import deduplicate_by_key
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import (
    POINT,
    POINT_HOUR_COLUMNS,
    READINGS,
    RESPONSE_COLUMNS,
)
from farelake.sources.weather import VERSION_COLUMNS, explode_hourly_entries
from farelake.storage.tables import TableSpec, Warehouse, by_month
from farelake.streaming.sinks import AVAILABLE_NOW, Pace, for_each_batch

LATEST_WEATHER = TableSpec(
    "silver", "latest_weather", {**POINT_HOUR_COLUMNS, **VERSION_COLUMNS}
)
INVALID_RESPONSES = TableSpec(
    "quarantine", "streamed_weather", QUARANTINE_COLUMNS, by_month("fetched_at")
)

BATCHES_PER_COMPACTION = 16


def get_latest_per_point(entries_df: DataFrame) -> DataFrame:
    """Return each point's latest observation with both readings present, breaking ties by latest version."""
    complete_df = entries_df.filter(
        "temperature IS NOT NULL AND precipitation IS NOT NULL"
    ).select(*LATEST_WEATHER.columns)
    return deduplicate_by_key(
        complete_df, POINT, ["observation_time", *VERSION_COLUMNS]
    )


def stream_latest_weather(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest complete reading per point. A late-arriving older reading never overwrites it.

    Returns one row per point, with the ID of its source response. Each micro-batch only appends its own latest
    readings, and the table is periodically compacted to one row per point.
    """
    warehouse = Warehouse(spark, root)
    table = warehouse[LATEST_WEATHER]
    quarantine = warehouse[INVALID_RESPONSES]

    def write_batch(valid_df: DataFrame) -> None:
        table.append(
            get_latest_per_point(
                explode_hourly_entries(valid_df, list(RESPONSE_COLUMNS))
            )
        )
        if table.write_count() > BATCHES_PER_COMPACTION:
            table.replace(get_latest_per_point(table.read()))

    responses_df = pace.read(SourceFolder(spark, source_dir), "weather_json")
    pace.run(
        [
            for_each_batch(
                table,
                responses_df,
                partial(load_responses, store=write_batch, quarantine=quarantine),
            )
        ]
    )
    latest_df = get_latest_per_point(table.create_if_absent().read())
    return latest_df.select(*POINT, "observation_time", "response_id", *READINGS)
