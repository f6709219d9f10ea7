"""Refresh the warehouse from input files, query it, or run a single job on a folder of raw tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from farelake.dashboard.build import page_path
from farelake.dashboard.panels import PANELS, serve_panel
from farelake.incremental.drift import DRIFT_REPORT, load_drifted_files
from farelake.jobs import JOBS, TOPICS
from farelake.periods import JANUARY_2024, Period
from farelake.plans.refresh import Inputs, read_check_results, refresh, table_sizes
from farelake.session import build_session
from farelake.storage.tables import Warehouse
from farelake.streaming.sinks import Pace

_PERIOD_ARG_OPTIONS = {"type": Period.parse, "metavar": "START..END"}
# Options of the ``run`` command that are forwarded to the job as keyword arguments.
_JOB_OPTIONS = (
    "root",
    "period",
    "history",
    "cutoff",
    "as_of",
    "months",
    "pace",
    "run_id",
)


def _list_jobs(_: argparse.Namespace) -> None:
    for topic, jobs in TOPICS.items():
        print(topic)
        for job in jobs:
            print(
                f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
            )


def _refresh(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.root)
    inputs = Inputs(arguments.trips, arguments.zones, arguments.weather)
    refresh(
        warehouse,
        inputs,
        arguments.period,
        run_id=arguments.run_id,
        time_zone=arguments.time_zone,
    )
    table_sizes(warehouse).show(truncate=False)
    read_check_results(warehouse).show(truncate=False)
    print(f"Dashboard: {page_path(warehouse)}")


def _load_files(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.root)
    load_drifted_files(warehouse, arguments.paths)
    warehouse[DRIFT_REPORT].read().show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    Warehouse(build_session(), arguments.root).sql(arguments.statement).show(
        truncate=False
    )


def _panel(arguments: argparse.Namespace) -> None:
    for point in serve_panel(
        Warehouse(build_session(), arguments.root), arguments.name
    ).toLocalIterator():
        print(*point, sep="\t")


def _list_unused(arguments: argparse.Namespace) -> None:
    for table in Warehouse(build_session(), arguments.root).tables():
        for folder in table.unused_folders():
            print(folder)


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    unsupported = sorted(options.keys() - inspect.signature(job).parameters.keys())
    if unsupported:
        raise SystemExit(f"{arguments.job} has no use for: {', '.join(unsupported)}")
    result = job(build_session(), arguments.source_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name the jobs and say what each does"
    ).set_defaults(command=_list_jobs)

    refresh_parser = subparsers.add_parser(
        "refresh", help="replace bronze, silver, gold and the dashboard"
    )
    refresh_parser.set_defaults(command=_refresh)
    refresh_parser.add_argument("--trips", required=True, help="Parquet file or folder")
    refresh_parser.add_argument("--zones", required=True, help="CSV file or folder")
    refresh_parser.add_argument(
        "--weather", required=True, help="JSON file or folder, in any layout"
    )
    refresh_parser.add_argument("--root", required=True, help="folder of the warehouse")
    refresh_parser.add_argument(
        "--period",
        default=JANUARY_2024,
        help="pickup days to load, END excluded",
        **_PERIOD_ARG_OPTIONS,
    )
    refresh_parser.add_argument(
        "--run-id", help="give the same id again to take up a run that was stopped"
    )
    refresh_parser.add_argument(
        "--time-zone",
        help="time zone of the trips, to match them with weather labelled in GMT",
    )

    load_parser = subparsers.add_parser(
        "load-files",
        help="load trip files with differing schemas into one bronze table",
    )
    load_parser.set_defaults(command=_load_files)
    load_parser.add_argument(
        "paths", nargs="+", help="Parquet files or folders, each with one schema"
    )
    load_parser.add_argument("--root", required=True, help="folder of the warehouse")

    sql_parser = subparsers.add_parser(
        "sql", help="query the stored tables, which are called <layer>_<name>"
    )
    sql_parser.set_defaults(command=_query)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--root", required=True, help="folder of the warehouse")

    panel_parser = subparsers.add_parser(
        "panel", help="print the points of one dashboard panel from stored gold"
    )
    panel_parser.set_defaults(command=_panel)
    panel_parser.add_argument("name", choices=PANELS)
    panel_parser.add_argument("--root", required=True, help="folder of the warehouse")

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders of earlier runs that no table holds any more"
    )
    unused_parser.set_defaults(command=_list_unused)
    unused_parser.add_argument("--root", required=True, help="folder of the warehouse")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "source_dir", help="folder that holds each raw table as <name>.parquet"
    )
    run_parser.add_argument(
        "--output", help="new folder to save the result in, as Parquet"
    )
    run_parser.add_argument(
        "--root", help="folder of the warehouse, for a job that stores tables"
    )
    run_parser.add_argument(
        "--period", help="pickup days to cover, END excluded", **_PERIOD_ARG_OPTIONS
    )
    run_parser.add_argument(
        "--history",
        help="days that a forecast learns from, END excluded",
        **_PERIOD_ARG_OPTIONS,
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day that a model scores"
    )
    run_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the moment that counts as now"
    )
    run_parser.add_argument(
        "--months", nargs="+", help="monthly files to load, written yyyy-MM"
    )
    run_parser.add_argument(
        "--run-id", help="give the same id again to take up a refresh that was stopped"
    )
    run_parser.add_argument(
        "--every",
        dest="pace",
        type=lambda interval: Pace(every=interval),
        metavar="LENGTH",
        help="keep a stream running and look for new files this often, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    arguments.command(arguments)
