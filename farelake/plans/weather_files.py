"""Load a folder of raw weather responses into a table with one row per point and hour."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.dedup import deduplicate_by_key
from farelake.parallel import run_concurrently
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import POINT, POINT_HOUR_COLUMNS, RESPONSE_COLUMNS
from farelake.sources.weather import (
    VERSION_COLUMNS,
    explode_hourly_entries,
    parse_responses,
)
from farelake.sources.weather_files import (
    INDEX_COLUMNS,
    read_response_files,
    write_response_files,
)
from farelake.storage import files
from farelake.storage.scratch import cached
from farelake.storage.tables import TableSpec, Warehouse, by_month

FILE_INDEX = TableSpec("landing", "weather_file_index", INDEX_COLUMNS)
_HOUR_COLUMNS = {**POINT_HOUR_COLUMNS, "fetched_at": "timestamp_ntz"}
LAST_FETCHED = TableSpec(
    "silver", "last_fetched_weather", _HOUR_COLUMNS, by_month("observation_time")
)
UNUSABLE_FILES = TableSpec(
    "quarantine", "weather_files", {"file_name": "string", "reason": "string"}
)


def land_response_files(warehouse: Warehouse, responses: DataFrame) -> str:
    """Write ``responses`` to a new landing folder and return its path.

    The file index is overwritten only after all files have been written.
    """
    landing_dir = files.make_folder(
        warehouse.spark, warehouse.path("landing", f"weather_files/{uuid.uuid4().hex}")
    )
    warehouse[FILE_INDEX].replace(write_response_files(responses, landing_dir))
    return landing_dir


def load_response_files(
    warehouse: Warehouse, file_index: DataFrame, landing_dir: str
) -> None:
    """Overwrite the weather table from the files in ``file_index`` and quarantine the unusable ones."""
    with cached(
        parse_responses(read_response_files(file_index, landing_dir))
    ) as parsed:
        latest_readings = deduplicate_by_key(
            explode_hourly_entries(parsed, [*RESPONSE_COLUMNS]),
            [*POINT, "observation_time"],
            [*VERSION_COLUMNS],
        )
        invalid_responses = parsed.filter("problem IS NOT NULL").selectExpr(
            "response_id", "problem AS reason"
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(warehouse[LAST_FETCHED].replace, latest_readings),
                partial(
                    warehouse[UNUSABLE_FILES].replace,
                    invalid_responses.join(file_index, "response_id"),
                ),
            ],
        )


def weather_files_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Land each weather response as a file, then load the files in any JSON layout, keeping the latest fetch.

    Returns one row per point and hour. Both readings come from the latest entry, even if they are null.
    """
    warehouse = Warehouse(spark, root)
    landing_dir = land_response_files(
        warehouse, SourceFolder(spark, source_dir).read("weather_json")
    )
    load_response_files(warehouse, warehouse[FILE_INDEX].read(), landing_dir)
    return warehouse[LAST_FETCHED].read()
