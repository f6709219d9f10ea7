"""Build the dashboard datasets and HTML page from the gold tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from farelake.dashboard import datasets
from farelake.dashboard.page import AXIS_HEADROOM, render_page
from farelake.operators.shape import union_all
from farelake.parallel import run_concurrently
from farelake.periods import JANUARY_2024, Period
from farelake.plans import gold
from farelake.sources.folder import SourceFolder
from farelake.storage.files import write_text
from farelake.storage.tables import TableSpec, Warehouse

# The page plots hourly rows for only this many trailing days. The datasets cover the full period.
PAGE_DAYS = 366

_VOLUME_COLUMNS = {"hour": "timestamp_ntz", "total_trips": "bigint"}
_REGRESSION_COLUMNS = dict.fromkeys(
    ("temperature", "fitted", "slope", "intercept", "r2"), "double"
)

VOLUME = TableSpec("dashboard", "volume", _VOLUME_COLUMNS)
MOVING_AVERAGE = TableSpec(
    "dashboard", "moving_average", {**_VOLUME_COLUMNS, "moving_avg": "double"}
)
CORRELATIONS = TableSpec(
    "dashboard",
    "correlations",
    {"metric_x": "string", "metric_y": "string", "correlation": "double"},
)
TREND = TableSpec("dashboard", "trend", {**_VOLUME_COLUMNS, **_REGRESSION_COLUMNS})
DAY_PROFILE = TableSpec(
    "dashboard",
    "day_profile",
    {"hour_of_day": "int", "hours": "bigint", "avg_trips": "double"},
    order_by=("hour_of_day",),
)
BOROUGHS = TableSpec(
    "dashboard",
    "boroughs",
    {
        "pickup_borough": "string",
        "total_trips": "bigint",
        "percentage": "double",
        "bar_order": "int",
        "label": "string",
    },
)
TABLES = (VOLUME, MOVING_AVERAGE, CORRELATIONS, TREND, DAY_PROFILE, BOROUGHS)


def page_path(warehouse: Warehouse) -> str:
    return warehouse.path("dashboard", "index.html")


def build(warehouse: Warehouse, period: Period) -> None:
    """Overwrite the six datasets and the HTML page using gold tables that cover ``period``.

    Regardless of trip volume, the data collected to the driver is bounded by ``PAGE_DAYS`` days
    of hourly rows and the number of boroughs in the zone lookup.
    """
    hourly_df = datasets.drop_incomplete_rows(warehouse[gold.HOURLY].read()).filter(
        period.contains("hour")
    )
    daily_df = datasets.drop_incomplete_rows(warehouse[gold.DAILY].read()).filter(
        period.contains("day")
    )
    outputs = [
        (VOLUME, hourly_df),
        (MOVING_AVERAGE, datasets.weekly_moving_average(hourly_df)),
        (CORRELATIONS, datasets.metric_correlations(hourly_df)),
        (TREND, datasets.trips_against_temperature(hourly_df)),
        (DAY_PROFILE, datasets.mean_trips_by_hour_of_day(hourly_df)),
        (BOROUGHS, datasets.borough_bars(daily_df)),
    ]
    plot_period = Period(
        max(period.start, period.end - timedelta(days=PAGE_DAYS)), period.end
    )

    def write_and_collect(table: TableSpec, df: DataFrame) -> tuple[str, list[Row]]:
        saved_df = warehouse[table].replace(df).read()
        return (
            table.name,
            (
                saved_df.filter(plot_period.contains("hour"))
                if "hour" in table.columns
                else saved_df
            ).collect(),
        )

    rows_by_table = dict(
        run_concurrently(
            warehouse.spark, [partial(write_and_collect, *output) for output in outputs]
        )
    )
    write_text(
        warehouse.spark, page_path(warehouse), render_page(plot_period, **rows_by_table)
    )


def summarize_dashboard(warehouse: Warehouse) -> DataFrame:
    """Return a one-row dashboard summary. ``borough_trips`` includes trips in hours without weather data."""
    hourly_df = warehouse[VOLUME].read().selectExpr("total_trips AS hour_trips")
    borough_df = warehouse[BOROUGHS].read().selectExpr("total_trips AS bar_trips")
    return union_all([hourly_df, borough_df]).selectExpr(
        "count(hour_trips) AS hourly_records",
        "coalesce(sum(hour_trips), 0) AS total_trips",
        "coalesce(sum(bar_trips), 0) AS borough_trips",
        f"max(bar_trips) * {AXIS_HEADROOM}D AS axis_max",
    )


def dashboard_build(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Build both gold tables, write the dashboard's datasets and page, and return its summary."""
    warehouse = Warehouse(spark, root)
    gold.build_from_sources(warehouse, SourceFolder(spark, source_dir), period)
    build(warehouse, period)
    return summarize_dashboard(warehouse)
