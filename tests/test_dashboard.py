"""Test the persisted dashboard against reference statistics computed with pandas."""

import re
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest

from farelake.dashboard import build, datasets, panels
from farelake.periods import Period
from farelake.plans import gold
from farelake.storage.tables import Warehouse
from tests.builders import NAN, trip, write_sources, zone
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("dashboard")))
    build.dashboard_build(spark, sample_dir, warehouse.root)
    return warehouse


def read_sorted_table(warehouse, table, *sort_cols):
    return (
        warehouse[table]
        .read()
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def read_dashboard_html(warehouse):
    return Path(build.page_path(warehouse)).read_text(encoding="utf-8")


def test_hourly_datasets_match_reference_statistics_for_hours_without_nulls(built):
    hourly_pdf = (
        read_sorted_table(built, gold.HOURLY, "hour").dropna().set_index("hour")
    )
    trip_counts = hourly_pdf.total_trips
    assert (
        read_sorted_table(built, build.VOLUME, "hour").total_trips.tolist()
        == trip_counts.tolist()
    )

    averages = read_sorted_table(built, build.MOVING_AVERAGE, "hour").moving_avg
    assert averages[84:-83].tolist() == pytest.approx(
        np.convolve(trip_counts, np.ones(168) / 168, "valid")
    )
    assert averages.isna().sum() == 84 + 83

    trend = np.polynomial.Polynomial.fit(hourly_pdf.temperature, trip_counts, 1)
    assert read_sorted_table(
        built, build.TREND, "hour"
    ).fitted.tolist() == pytest.approx(trend(hourly_pdf.temperature).tolist())

    profile = [trip_counts[trip_counts.index.hour == hour].mean() for hour in range(24)]
    assert read_sorted_table(
        built, build.DAY_PROFILE, "hour_of_day"
    ).avg_trips.tolist() == pytest.approx(profile)

    matrix = np.corrcoef(hourly_pdf[sorted(hourly_pdf)], rowvar=False).round(2)
    assert (
        read_sorted_table(
            built, build.CORRELATIONS, "metric_x", "metric_y"
        ).correlation.tolist()
        == matrix.ravel().tolist()
    )


def test_page_renders_six_charts_without_external_resources(built):
    page = read_dashboard_html(built)
    charts = [ElementTree.fromstring(svg) for svg in re.findall("<svg.*?</svg>", page)]
    assert len(charts) == 6
    assert len(charts[0].findall("circle")) == built[build.VOLUME].read().count()
    assert set(read_sorted_table(built, build.BOROUGHS, "bar_order").label) <= set(
        charts[-1].itertext()
    )
    assert not re.search("<script|src=|href=", page)


def test_rebuild_overwrites_page_and_escapes_html_in_names(
    spark, warehouse, odd_dir, tmp_path
):
    build.dashboard_build(spark, odd_dir, warehouse.root)
    source_dir = write_sources(
        tmp_path, taxi_trips=[trip()], taxi_zones=[zone(1, "Harbour", "<b>Bold</b>")]
    )
    assert_same_rows(
        build.dashboard_build(spark, source_dir, warehouse.root), [(0, 0, 1, 1.15)]
    )
    page = read_dashboard_html(warehouse)
    assert "&lt;b&gt;Bold" in page and "<b>" not in page and "North" not in page
    assert page.count("Not enough data") == 5


def test_moving_average_is_unchanged_for_multi_year_period(spark, sample_dir):
    year = Period.parse("2024-01-01..2025-01-01")
    decades = Period.parse("2000-01-01..2040-01-01")
    assert_same_rows(
        *(
            datasets.hourly_moving_average(spark, sample_dir, period=period)
            for period in (decades, year)
        )
    )


def test_bar_chart_excludes_days_with_nan_revenue(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, taxi_trips=[trip(), trip(total_amount=NAN), trip("2024-01-06")]
    )
    assert_same_rows(build.dashboard_build(spark, source_dir), [(0, 0, 1, 1.15)])


def test_page_renders_recent_days_while_datasets_keep_full_history(
    spark, warehouse, sample_dir, monkeypatch
):
    monkeypatch.setattr(build, "PAGE_DAYS", 2)
    assert (
        build.dashboard_build(spark, sample_dir, warehouse.root).first().hourly_records
        > 48
    )
    volume_chart = ElementTree.fromstring(
        re.search("<svg.*?</svg>", read_dashboard_html(warehouse))[0]
    )
    assert 0 < len(volume_chart.findall("circle")) <= 48


@pytest.mark.parametrize("name", panels.PANELS)
def test_panel_reads_only_gold_tables_and_returns_sorted_points(built, name):
    points_df = panels.serve_panel(built, name)
    assert all("/gold/" in uri for uri in points_df.inputFiles())
    positions = [point.position for point in points_df.collect()]
    assert positions and positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (datasets.hourly_moving_average, "hour"),
        (datasets.temperature_trend, "temperature"),
        (datasets.hour_of_day_profile, "hour_of_day"),
        (datasets.borough_share, "total_trips"),
    ],
)
def test_dataset_job_reads_from_warehouse_without_source_files(
    spark, built, sample_dir, job, order
):
    rows = job(spark, "no such folder", built.root).collect()
    assert [row[order] for row in rows] == sorted(row[order] for row in rows)
    assert_same_rows(rows, job(spark, sample_dir))
