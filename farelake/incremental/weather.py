"""Upsert revised weather readings and restate the affected trips."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import timestamp_ntz_literal
from farelake.operators.bloom import BloomFilter
from farelake.operators.dedup import ROW_HASH, append_unseen
from farelake.operators.lookup import lookup_join
from farelake.parallel import run_concurrently
from farelake.periods import JANUARY_2024, Period
from farelake.plans import silver
from farelake.plans.cleaning import with_weather
from farelake.plans.gold import pickup_hour
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, POINT, POINT_HOUR_COLUMNS, READINGS
from farelake.sources.weather import (
    VERSION_COLUMNS,
    INVALID_RESPONSE_COLUMNS,
    city_weather,
    get_latest_readings,
    parse_responses,
    versioned_entries,
)
from farelake.storage.scratch import cached, ddl, releasing_scratch
from farelake.storage.tables import Table, TableSpec, Warehouse, by_day, by_month

POINT_HOURS = TableSpec(
    "silver",
    "point_weather",
    {
        **POINT_HOUR_COLUMNS,
        **{
            f"{reading}_version": f"struct<{ddl(VERSION_COLUMNS)}>"
            for reading in READINGS
        },
        "last_fetched_at": "timestamp_ntz",
    },
    by_day("observation_time"),
)
QUARANTINE_COLUMNS = {**INVALID_RESPONSE_COLUMNS, ROW_HASH: "bigint"}
UNMERGED_RESPONSES = TableSpec(
    "quarantine", "unmerged_weather", QUARANTINE_COLUMNS, by_month("fetched_at")
)

SILVER_BY_DAY = TableSpec("silver", "trips_by_day", silver.COLUMNS, by_day(PICKUP))
RESTATED_HOURS = TableSpec(
    "checks",
    "restated_hours",
    {
        "hour": "timestamp_ntz",
        "trips_updated": "bigint",
        **{
            f"{prefix}_{reading}": "double"
            for reading in READINGS
            for prefix in ("old", "new")
        },
    },
)


def load_responses(
    responses: DataFrame, store: Callable[[DataFrame], object], quarantine: Table
) -> None:
    """Parse raw ``responses`` once, pass valid rows to ``store`` and append invalid rows to ``quarantine``."""
    with cached(parse_responses(responses)) as parsed:
        valid = parsed.filter("problem IS NULL")
        invalid = parsed.filter("problem IS NOT NULL")
        run_concurrently(
            quarantine.spark,
            [partial(store, valid), partial(append_unseen, quarantine, invalid)],
        )


def merge_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert raw ``responses`` into the hourly weather table for all points.

    Each stored reading includes its source version, so loads are idempotent and can arrive in any
    order. Only the daily partitions covered by the responses are rewritten, and within them rows
    for unaffected points bypass the merge.
    """
    table = warehouse[POINT_HOURS]
    point_day_key = F.xxhash64(
        *(F.col(coord) + 0.0 for coord in POINT), F.col("observation_time").cast("date")
    )

    def upsert(valid: DataFrame) -> None:
        updates = versioned_entries(valid)
        overlapping_days = table.exists() and table.partitions().intersection(
            table.partitions_of(updates)
        )
        if not overlapping_days:
            table.append(get_latest_readings(updates))
            return
        may_match = BloomFilter(
            updates.select(point_day_key.alias("point_day")).distinct()
        ).may_contain(point_day_key)

        def merge_updates(existing: DataFrame) -> DataFrame:
            return get_latest_readings(
                updates.unionByName(existing.filter(may_match))
            ).unionByName(existing.filter(~may_match))

        table.update(overlapping_days, merge_updates)

    with releasing_scratch(warehouse.spark):
        load_responses(responses, upsert, warehouse[UNMERGED_RESPONSES])


def _collect_fetch_months(responses: DataFrame) -> list[date]:
    return sorted(
        month
        for (month,) in responses.select(F.trunc("fetched_at", "month"))
        .distinct()
        .collect()
    )


def weather_upsert(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert overlapping responses, batched by fetch month, into one row per point and hour.

    A newer reading overwrites an older one unless the newer value is null.
    """
    warehouse = Warehouse(spark, root)
    responses = SourceFolder(spark, source_dir).read("weather_json")
    for month in _collect_fetch_months(responses):
        merge_responses(
            warehouse, responses.filter(Period.month_of(month).contains("fetched_at"))
        )
    return (
        warehouse[POINT_HOURS]
        .create_if_absent()
        .read()
        .select(*POINT_HOUR_COLUMNS, "last_fetched_at")
    )


def find_stale_hours(silver_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the pickup hours whose trips have readings that differ from ``weather``."""
    grouped_trips = silver_trips.groupBy(
        pickup_hour(), *(F.col(name).alias(f"old_{name}") for name in READINGS)
    )
    new_readings = weather.withColumnsRenamed(
        {name: f"new_{name}" for name in READINGS}
    )
    joined = lookup_join(
        grouped_trips.agg(F.count("*").alias("trips_updated")), new_readings, "hour"
    )
    return joined.filter(
        " OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in READINGS)
    )


def restate_weather(
    warehouse: Warehouse, weather: DataFrame, silver_table: TableSpec = SILVER_BY_DAY
) -> DataFrame:
    """Update stored silver trips with the readings in ``weather`` and return the hours that changed.

    Stale readings are detected from the stored rows, and only partitions that contain them are rewritten.
    """
    table = warehouse[silver_table]
    stale_hours = (
        warehouse[RESTATED_HOURS]
        .replace(find_stale_hours(table.read(), weather))
        .read()
    )
    partitions = table.partitions_of(stale_hours.withColumnRenamed("hour", PICKUP))
    if partitions:
        table.update(
            partitions, lambda trips: with_weather(trips.drop(*READINGS), weather)
        )
    return stale_hours


def weather_revision_restate(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
    as_of: datetime = datetime(2024, 2, 8),
) -> DataFrame:
    """Build silver trips with the weather fetched before ``as_of``, then restate them with the latest readings.

    Returns one row per changed pickup hour, with the old and new readings and the number of trips updated.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    weather_as_of = city_weather(
        sources.read("weather_docs").filter(
            F.col("fetched_at") < timestamp_ntz_literal(as_of)
        )
    )
    trips = sources.trips().filter(period.contains(PICKUP))
    warehouse[SILVER_BY_DAY].replace(
        silver.enrich(trips, sources.zone_lookup(), weather_as_of)
    )
    return restate_weather(warehouse, sources.city_weather())
