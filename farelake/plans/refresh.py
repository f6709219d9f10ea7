"""End-to-end pipeline from input files to the dashboard, with support for stopping and resuming."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from farelake.dashboard import build as dashboard
from farelake.operators.shape import union_all
from farelake.parallel import run_concurrently
from farelake.periods import JANUARY_2024, Period
from farelake.plans import bronze, gold, silver
from farelake.plans.table_checks import results_table_spec
from farelake.sources.folder import SourceFolder
from farelake.sources.landing import land_weather, land_zones
from farelake.sources.trip_files import read_trip_files
from farelake.sources.weather import read_weather_documents
from farelake.sources.zones import read_zone_csv
from farelake.storage.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Input file or directory paths: ``trips`` (Parquet), ``zones`` (CSV) and ``weather`` responses (JSON)."""

    trips: str
    zones: str
    weather: str


@dataclass(frozen=True)
class _Step:
    name: str
    tables: tuple[TableSpec, ...]
    build: Callable[[], object]


def _build_steps(
    warehouse: Warehouse, inputs: Inputs, period: Period, time_zone: str | None
) -> list[_Step]:
    spark = warehouse.spark

    def load_trips() -> None:
        bronze.load_trips(warehouse, read_trip_files(spark, inputs.trips), period)

    def load_zones() -> None:
        bronze.load_zones(warehouse, read_zone_csv(spark, inputs.zones))

    def load_weather() -> None:
        bronze.load_city_weather(
            warehouse, read_weather_documents(spark, inputs.weather)
        )

    return [
        _Step("bronze_trips", (bronze.TRIPS,), load_trips),
        _Step("bronze_zones", (bronze.ZONES,), load_zones),
        _Step(
            "bronze_weather", tuple(bronze.CITY_WEATHER_LISTS.values()), load_weather
        ),
        _Step(
            "silver_trips", (silver.TRIPS,), partial(silver.build, warehouse, time_zone)
        ),
        _Step("gold_hourly", (gold.HOURLY,), partial(gold.build_hourly, warehouse)),
        _Step("gold_daily", (gold.DAILY,), partial(gold.build_daily, warehouse)),
        _Step(
            "dashboard", dashboard.TABLES, partial(dashboard.build, warehouse, period)
        ),
    ]


def refresh(
    warehouse: Warehouse,
    inputs: Inputs,
    period: Period = JANUARY_2024,
    *,
    run_id: str | None = None,
    stop_before: str | None = None,
    time_zone: str | None = None,
) -> list[str]:
    """Rebuild each layer for ``period`` from its stored upstream layer and return the executed step names.

    Steps within a layer are independent and run concurrently. Each table records the ``run_id``
    once its build and checks complete, so rerunning with the same id skips completed steps and
    runs the rest. If ``stop_before`` is set, the run ends before that step. See
    :func:`farelake.plans.silver.build` for ``time_zone``.
    """
    steps = _build_steps(warehouse, inputs, period, time_zone)
    step_names = [step.name for step in steps]
    if stop_before is not None:
        if stop_before not in step_names:
            raise ValueError(
                f"no step is called {stop_before!r}; choose from {', '.join(step_names)}"
            )
        steps = steps[: step_names.index(stop_before)]
    load_id = f"{run_id or uuid.uuid4().hex}_{period}_{time_zone or 'as-written'}"

    def is_complete(step: _Step) -> bool:
        return all(load_id in warehouse[table].loads() for table in step.tables)

    def run_step(step: _Step) -> str:
        step.build()
        for table in step.tables:
            warehouse[table].record(load_id)
        log.info("finished %s", step.name)
        return step.name

    executed_steps: list[str] = []
    for _, layer_steps in groupby(steps, key=lambda step: step.tables[0].layer):
        # Once a layer has changed, all downstream layers are stale.
        pending_steps = [
            step for step in layer_steps if executed_steps or not is_complete(step)
        ]
        executed_steps += run_concurrently(
            warehouse.spark, [partial(run_step, step) for step in pending_steps]
        )
    return executed_steps


def land_inputs(
    warehouse: Warehouse, sources: SourceFolder, run_id: str | None = None
) -> Inputs:
    """Land the raw zones as CSV and weather as JSON, and return the input paths for a refresh.

    Each run lands new copies. Only a run resumed with the same ``run_id`` reuses its existing files.
    """
    delivery_id = run_id or uuid.uuid4().hex
    zones_path, weather_path = run_concurrently(
        warehouse.spark,
        [
            partial(land_zones, warehouse, sources.read("taxi_zones"), delivery_id),
            partial(land_weather, warehouse, sources.read("weather_docs"), delivery_id),
        ],
    )
    return Inputs(sources.path("taxi_trips"), zones_path, weather_path)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each stored layer table and the number of trips it represents."""
    sum_trips_expr = "coalesce(sum(total_trips), 0)"
    trip_count_exprs = [
        (bronze.TRIPS, "count(*)"),
        *(
            (table, "bigint(NULL)")
            for table in (bronze.ZONES, *bronze.CITY_WEATHER_LISTS.values())
        ),
        (silver.TRIPS, "count(*)"),
        (gold.HOURLY, sum_trips_expr),
        (gold.DAILY, sum_trips_expr),
    ]
    return union_all(
        warehouse[table]
        .read()
        .selectExpr(
            f"'{table.full_name}' AS table_name",
            "count(*) AS row_count",
            f"{count_expr} AS total_trips",
        )
        for table, count_expr in trip_count_exprs
    )


def read_check_results(warehouse: Warehouse) -> DataFrame:
    """Return the data quality check results from the latest refresh."""
    return union_all(
        warehouse[results_table_spec(table)].read()
        for table in (bronze.TRIPS, bronze.ZONES, silver.TRIPS)
    )


def full_refresh_run(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the sources to the dashboard and return the size of each stored table.

    Zones and weather are first landed as CSV and JSON, the formats that :func:`refresh` reads. Silver
    and both gold tables must have matching trip totals. Output from an earlier run is reused only
    when its ``run_id`` is passed to resume it.
    """
    warehouse = Warehouse(spark, root)
    refresh(
        warehouse,
        land_inputs(warehouse, SourceFolder(spark, source_dir), run_id),
        period,
        run_id=run_id,
    )
    return table_sizes(warehouse)


def restart_after_stop(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    period: Period = JANUARY_2024,
) -> DataFrame:
    """Simulate a recovery: stop a run before the daily gold step, resume it, and return the daily table.

    The resumed run skips the completed bronze, silver and hourly gold steps.
    """
    warehouse = Warehouse(spark, root)
    run_id = uuid.uuid4().hex
    inputs = land_inputs(warehouse, SourceFolder(spark, source_dir), run_id)
    refresh(warehouse, inputs, period, run_id=run_id, stop_before="gold_daily")
    refresh(warehouse, inputs, period, run_id=run_id, stop_before="dashboard")
    return warehouse[gold.DAILY].read_in_order()
