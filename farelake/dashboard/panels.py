"""Serve individual dashboard panels from the gold tables, with data points in plot order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.dashboard import datasets
from farelake.operators.shape import union_all
from farelake.periods import JANUARY_2024, Period
from farelake.plans import gold
from farelake.sources.folder import SourceFolder
from farelake.storage.tables import TableSpec, Warehouse

_HOUR_LABEL = "replace(left(string(hour), 16), ' ', 'T')"
_METRICS = ("metric_x", "metric_y")
_METRICS_LABEL = "metric_x || '/' || metric_y"


@dataclass(frozen=True)
class Panel:
    """Panel spec: ``dataset`` transforms the complete rows of ``table``; ``label`` and ``value`` are SQL expressions."""

    table: TableSpec
    dataset: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    label: str
    value: str


PANELS = {
    "volume": Panel(
        gold.HOURLY, datasets.hourly_volume, ("hour",), _HOUR_LABEL, "total_trips"
    ),
    "moving_average": Panel(
        gold.HOURLY,
        datasets.weekly_moving_average,
        ("hour",),
        _HOUR_LABEL,
        "moving_avg",
    ),
    "trend": Panel(
        gold.HOURLY,
        datasets.trips_against_temperature,
        ("temperature", "hour"),
        _HOUR_LABEL,
        "fitted",
    ),
    "hour_of_day": Panel(
        gold.HOURLY,
        datasets.mean_trips_by_hour_of_day,
        ("hour_of_day",),
        "lpad(hour_of_day, 2, '0')",
        "avg_trips",
    ),
    "borough": Panel(
        gold.DAILY,
        datasets.borough_bars,
        ("bar_order",),
        "pickup_borough",
        "total_trips",
    ),
    "correlations": Panel(
        gold.HOURLY,
        datasets.metric_correlations,
        _METRICS,
        _METRICS_LABEL,
        "correlation",
    ),
}


def serve_panel(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the sorted data points of a panel in ``PANELS``, with a 1-based ``position``. Reads only gold tables."""
    if name not in PANELS:
        raise ValueError(
            f"no panel is called {name!r}; choose from {', '.join(PANELS)}"
        )
    panel = PANELS[name]
    panel_df = panel.dataset(
        datasets.drop_incomplete_rows(warehouse[panel.table].read())
    )
    numbered_df = panel_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*panel.order))
    ).orderBy("position")
    return numbered_df.selectExpr(
        "position", f"{panel.label} AS label", f"double({panel.value}) AS value"
    )


def dashboard_panels_serve(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Build both gold tables once, then serve each panel from them independently without rescanning trips.

    Returns one row per data point of the five series panels. The correlation matrix is served the same way and
    saved as ``dashboard_served_correlations``.
    """
    warehouse = Warehouse(spark, root)
    gold.build_from_sources(warehouse, SourceFolder(spark, source_dir), period)
    panel_dfs = {name: serve_panel(warehouse, name) for name in PANELS}
    matrix_df = panel_dfs.pop("correlations")
    warehouse[
        TableSpec("dashboard", "served_correlations", dict(matrix_df.dtypes))
    ].replace(matrix_df)
    return union_all(
        df.select(F.lit(name).alias("panel"), "*") for name, df in panel_dfs.items()
    )
