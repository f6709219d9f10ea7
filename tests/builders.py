"""Test data builders for the raw tables. All data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake.sources.schemas import DROPOFF, HOURLY_TYPE, PICKUP, SOURCE_TABLES
from farelake.storage.tables import Table

_READINGS_TYPE = pa.list_(pa.float64())
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    HOURLY_TYPE: pa.struct(
        {
            "time": pa.list_(pa.string()),
            "temperature_2m": _READINGS_TYPE,
            "precipitation": _READINGS_TYPE,
        }
    ),
}

NAN = float("nan")
INFINITY = float("inf")


def at(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def trip(
    pickup: str | datetime | None = "2024-01-05 08:10",
    minutes: float | None = 10,
    **columns: object,
) -> dict:
    """Build a default trip from zone 1 to zone 2, with ``file_month`` set to its pickup month."""
    pickup_time = at(pickup)
    return {
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: (
            None
            if pickup_time is None or minutes is None
            else pickup_time + timedelta(minutes=minutes)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "total_amount": 10.0,
        "file_month": f"{pickup_time:%Y-%m}" if pickup_time else "2024-01",
        **columns,
    }


def zone(
    location_id: int | None, name: str | None, borough: str | None, **columns: object
) -> dict:
    return {"location_id": location_id, "zone": name, "borough": borough, **columns}


ZONES = (
    zone(1, "Harbour", "North"),
    zone(2, "Market", "South"),
    zone(3, "Marsh", None),
)


def hourly_lists(
    first_hour: str, temperatures: Sequence, precipitations: Sequence | None = None
) -> dict:
    """Build the hourly arrays of a weather response, with one timestamp per value in ``temperatures``."""
    hours = [
        at(first_hour) + timedelta(hours=offset) for offset in range(len(temperatures))
    ]
    return {
        "time": [f"{hour:%Y-%m-%dT%H:%M}" for hour in hours],
        "temperature_2m": list(temperatures),
        "precipitation": (
            [0.0] * len(hours) if precipitations is None else list(precipitations)
        ),
    }


def weather_document(
    response_id: int, hourly: dict | None, fetched_at: str = "2024-02-01"
) -> dict:
    request_params = {
        "latitude": 40.7,
        "longitude": -74.0,
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 1, 31),
    }
    return {
        "response_id": response_id,
        "fetched_at": at(fetched_at),
        **request_params,
        "hourly": hourly,
    }


def raw_response(
    response_id: int,
    body: dict | str | None,
    fetched_at: str = "2024-02-01",
    point: tuple = (40.7, -74.0),
) -> dict:
    """Build a ``weather_json`` row. A dict ``body`` is serialized as the hourly arrays of a well-formed response."""
    body_text = (
        json.dumps({"timezone": "GMT", "hourly": body})
        if isinstance(body, dict)
        else body
    )
    coordinates = {"latitude": point[0], "longitude": point[1]}
    return {
        "response_id": response_id,
        "fetched_at": at(fetched_at),
        **coordinates,
        "body": body_text,
    }


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SOURCE_TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_raw_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the raw ``table``."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in SOURCE_TABLES[table].items()
    )
    return spark.createDataFrame(_to_arrow_table(table, rows), schema)


def write_raw_file(base_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Atomically add one file to a raw table, so that a running stream never reads a partial file."""
    table_dir = Path(base_dir) / f"{table}.parquet"
    filename = f"{uuid.uuid4().hex}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_sources(base_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to ``base_dir``. Omitted tables are empty, except that zones default to ``ZONES``."""
    tables.setdefault("taxi_zones", ZONES)
    for table in SOURCE_TABLES:
        write_raw_file(base_dir, table, tables.get(table, []))
    return str(base_dir)


def data_files(table: Table) -> dict[str, int]:
    """Map each of the table's current data files to its modification time."""
    paths = (Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles())
    return {
        str(path.relative_to(table.path)): path.stat().st_mtime_ns for path in paths
    }


def changed_partitions(before: dict[str, int], after: dict[str, int]) -> set[str]:
    """Return the values of the partitions that differ between two :func:`data_files` listings."""
    return {
        Path(name).parts[1].partition("=")[2]
        for name, _ in before.items() ^ after.items()
    }
