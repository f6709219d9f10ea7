"""Test that every deterministic job matches its reference SQL."""

import inspect

import pytest

from farelake.jobs import JOBS
from farelake.plain_sql import plain_sql
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if plain_sql(job)]
TABLE_WRITING_JOBS = [
    name for name in JOBS_WITH_SQL if "root" in inspect.signature(JOBS[name]).parameters
]
# These jobs report the changes made by the current run, so a rerun reports no changes.
CHANGE_REPORTING_JOBS = ("land_trip_files_once", "zones_upsert")


@pytest.fixture(scope="module")
def shared_root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("shared"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, source_dir, name):
    assert_matches_sql(JOBS[name](spark, source_dir), JOBS[name], source_dir)


@pytest.mark.parametrize(
    "name", [name for name in TABLE_WRITING_JOBS if name not in CHANGE_REPORTING_JOBS]
)
def test_job_is_idempotent_in_shared_warehouse(spark, odd_dir, shared_root, name):
    JOBS[name](spark, odd_dir, shared_root)
    assert_matches_sql(JOBS[name](spark, odd_dir, shared_root), JOBS[name], odd_dir)
