"""Silver layer: cleaned trips enriched with zones and pickup-hour weather."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.checks import require_passed
from farelake.parallel import run_concurrently
from farelake.periods import JANUARY_2024, Period
from farelake.plans import bronze
from farelake.plans.cleaning import with_weather, zoned_trips
from farelake.plans.table_checks import replace_and_check, silver_checks
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import PICKUP, READINGS, TRIP_COLUMNS, TRIP_FACTS
from farelake.sources.weather import (
    to_local_time,
    get_latest_per_hour,
    join_hourly_lists,
)
from farelake.storage.tables import TableSpec, Warehouse, by_month

ZONED_COLUMNS = {
    **{name: TRIP_COLUMNS[name] for name in TRIP_FACTS},
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
}
COLUMNS = {**ZONED_COLUMNS, **dict.fromkeys(READINGS, "double")}

TRIPS = TableSpec("silver", "trips", COLUMNS, by_month(PICKUP))
# Silver table for jobs that do not need weather data and should not be blocked by it.
ZONED_TRIPS = TableSpec("silver", "zoned_trips", ZONED_COLUMNS, by_month(PICKUP))


def enrich(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Clean raw ``trips`` and join zones and weather, returning one silver row per clean trip."""
    return with_weather(zoned_trips(trips, zones), weather).select(*COLUMNS)


def build(warehouse: Warehouse, time_zone: str | None = None) -> None:
    """Rebuild silver from the stored bronze tables and raise if it fails the checks that gold relies on.

    By default, weather time labels are joined to pickup hours without conversion. If the trips'
    ``time_zone`` is given, the labels are first converted to it from GMT.
    """
    list_dfs = (warehouse[table].read() for table in bronze.CITY_WEATHER_LISTS.values())
    weather = get_latest_per_hour(join_hourly_lists("response_id", *list_dfs))
    if time_zone:
        weather = to_local_time(weather, time_zone)
    trips = enrich(
        warehouse[bronze.TRIPS].read(), warehouse[bronze.ZONES].read(), weather
    )
    require_passed(replace_and_check(warehouse, TRIPS, trips, silver_checks("silver")))


def build_from_sources(
    warehouse: Warehouse, sources: SourceFolder, period: Period
) -> None:
    """Rebuild silver directly from the raw tables, for runs that do not need a bronze copy."""
    trips = sources.trips().filter(period.contains(PICKUP))
    warehouse[TRIPS].replace(
        enrich(trips, sources.zone_lookup(), sources.city_weather())
    )


def silver_trips_build(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Load bronze, then build and validate the silver table of clean trips with zones and weather.

    Returns the stored table, one row per clean trip in ``period``. Trips with an unknown dropoff zone or
    no weather for their pickup hour are kept, with nulls in those columns.
    """
    warehouse = Warehouse(spark, root)
    sources = SourceFolder(spark, source_dir)
    run_concurrently(
        spark,
        [
            partial(bronze.load_trips, warehouse, sources.trips(), period),
            partial(bronze.load_zones, warehouse, sources.read("taxi_zones")),
            partial(bronze.load_city_weather, warehouse, sources.read("weather_docs")),
        ],
    )
    build(warehouse)
    return warehouse[TRIPS].read()


def weather_realign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct hourly weather rows from the three child tables that a loader split the arrays into.

    Returns one row per stored time label. An invalid label yields a null ``observation_time``. A missing
    reading yields a null without shifting subsequent readings.
    """
    table_names = ("weather_times", "weather_temperatures", "weather_precipitations")
    return join_hourly_lists(
        "parent_id", *map(SourceFolder(spark, source_dir).read, table_names)
    )
