import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.cli import main
from farelake.jobs import JOBS
from farelake.plans.refresh import land_inputs
from farelake.sources.folder import SourceFolder
from tests.builders import trip, write_sources


def test_every_job_appears_in_list_output_and_readme(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert f"  {name} " in listing and f"`{name}`" in readme
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "source_dir"]


def test_run_passes_job_options_and_writes_output(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, taxi_trips=[trip(), trip("2024-02-02", pulocationid=2)]
    )
    main(
        [
            "run",
            "borough_share",
            source_dir,
            "--period",
            "2024-02-01..2024-03-01",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out")["pickup_borough"].to_pylist() == ["South"]


def test_run_rejects_unsupported_job_option(empty_dir):
    with pytest.raises(SystemExit, match="no use for: cutoff"):
        main(["run", "borough_share", empty_dir, "--cutoff", "2024-01-01"])


def test_refresh_builds_dashboard_from_input_files(spark, warehouse, odd_dir, capsys):
    inputs = land_inputs(warehouse, SourceFolder(spark, odd_dir))
    main(
        [
            "refresh",
            "--root",
            warehouse.root,
            *(f"--{name}={path}" for name, path in vars(inputs).items()),
        ]
    )
    assert Path(capsys.readouterr().out.split("Dashboard: ")[1].strip()).is_file()
    main(["panel", "--root", warehouse.root, "borough"])
    assert capsys.readouterr().out.startswith("1\t")


def test_backfill_loads_only_requested_months(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "monthly_backfill",
            odd_dir,
            "--months",
            "2024-02",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out")["file_month"].to_pylist() == ["2024-02"]


def test_files_with_schema_drift_can_be_loaded_and_queried(warehouse, tmp_path, capsys):
    pq.write_table(
        pa.table({"Total_Amount": [12.5, 30.0], "note": ["a", "b"]}),
        tmp_path / "old.parquet",
    )
    main(["load-files", "--root", warehouse.root, str(tmp_path / "old.parquet")])
    main(
        [
            "sql",
            "--root",
            warehouse.root,
            "SELECT sum(total_amount) FROM bronze_standard_trips",
        ]
    )
    output = capsys.readouterr().out
    assert "unknown" in output and "42.5" in output


def test_unused_lists_folders_superseded_by_later_run(warehouse, odd_dir, capsys):
    for _ in range(2):
        main(["run", "approx_distinct_routes", odd_dir, "--root", warehouse.root])
    capsys.readouterr()
    main(["unused", "--root", warehouse.root])
    [folder] = capsys.readouterr().out.splitlines()
    assert Path(folder).parent.name == "route_sketches"
