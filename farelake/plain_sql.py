"""Reference SQL queries that reproduce job results from the raw tables.

Each query is stored as ``sql/<job name>.sql`` in the job's package. The queries target DuckDB and
prioritize readability over performance. Tests validate each job's output against its query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

# CTEs available to every query, such as zone_lookup and clean_trips.
_COMMON_CTES_PATH = Path(__file__).parent / "sources" / "sql" / "common_terms.sql"


def with_common_ctes(query: str) -> str:
    return f"{_COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def plain_sql(job: Callable) -> str | None:
    """Return the job's self-contained reference query, or None if it has no SQL equivalent (e.g. a model)."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_common_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
