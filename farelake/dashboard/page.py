"""Render the dashboard as a self-contained HTML file that needs no JavaScript or network access."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from html import escape
from importlib.resources import files
from string import Template

from pyspark.sql import Row

from farelake.dashboard import charts
from farelake.dashboard.charts import Point
from farelake.periods import Period
from farelake.plans.gold import HOURLY_METRICS

# Ratio of the borough axis maximum to the longest bar, leaving room for that bar's label.
AXIS_HEADROOM = 1.15
_HOUR_FORMAT = "%d %b %H:%M"


def render_page(
    period: Period,
    volume: Sequence[Row],
    moving_average: Sequence[Row],
    correlations: Sequence[Row],
    trend: Sequence[Row],
    day_profile: Sequence[Row],
    boroughs: Sequence[Row],
) -> str:
    """Render the HTML page from the six datasets. Input rows do not need to be sorted."""
    panels = [
        _render_time_series_panel("Trips per hour", volume, "total_trips", period),
        _render_time_series_panel(
            "Seven-day mean of trips per hour", moving_average, "moving_avg", period
        ),
        _render_panel(
            "Correlation of the hourly metrics",
            correlations,
            "correlation",
            _render_correlations,
        ),
        _render_panel(
            "Trips per hour against temperature",
            trend,
            "temperature",
            _render_temperature_trend,
        ),
        _render_panel(
            "Mean trips by hour of the day",
            day_profile,
            "avg_trips",
            _render_day_profile,
        ),
        _render_panel(
            "Trips by pickup borough", boroughs, "total_trips", _render_boroughs
        ),
    ]
    total_trips = sum(row.total_trips for row in volume)
    last_day = period.end - timedelta(days=1)
    headline = f"{period.start} to {last_day}: {total_trips:,} trips in {len(volume):,} hours with full weather"
    template = Template(
        files(__package__).joinpath("page.html").read_text(encoding="utf-8")
    )
    return template.substitute(headline=headline, panels="\n".join(panels))


def _filter_finite_rows(rows: Sequence[Row], column: str) -> list[Row]:
    return [
        row for row in rows if row[column] is not None and math.isfinite(row[column])
    ]


def _render_panel(
    title: str,
    rows: Sequence[Row],
    required_column: str,
    render_chart: Callable[[Sequence[Row]], str],
) -> str:
    """Render rows with a finite ``required_column`` value as a chart above a collapsible table."""
    rows = sorted(_filter_finite_rows(rows, required_column))
    if not rows:
        return f"<section><h2>{title}</h2><p>Not enough data.</p></section>"
    header = "".join(f"<th>{name}</th>" for name in rows[0].asDict())
    body = "".join(f"<tr>{''.join(map(_render_cell, row))}</tr>" for row in rows)
    table = f"<details><summary>Table</summary><table><tr>{header}</tr>{body}</table></details>"
    return f"<section><h2>{title}</h2>{render_chart(rows)}{table}</section>"


def _render_cell(value: object) -> str:
    if isinstance(value, float):
        return f"<td>{value:,.2f}</td>"
    return f"<td>{'' if value is None else escape(str(value))}</td>"


def _render_time_series_panel(
    title: str, hourly_rows: Sequence[Row], column: str, period: Period
) -> str:
    start = datetime.fromordinal(period.start.toordinal())
    day = timedelta(days=1)

    def render_chart(rows: Sequence[Row]) -> str:
        points = [
            Point(
                (row.hour - start) / day,
                row[column],
                f"{row.hour:{_HOUR_FORMAT}}: {row[column]:,g}",
            )
            for row in rows
        ]
        return charts.line_chart(
            points, lambda day_offset: f"{start + day_offset * day:%d %b}"
        )

    return _render_panel(title, hourly_rows, column, render_chart)


def _render_correlations(rows: Sequence[Row]) -> str:
    return charts.heatmap(
        list(HOURLY_METRICS),
        {(row.metric_x, row.metric_y): row.correlation for row in rows},
    )


def _render_temperature_trend(rows: Sequence[Row]) -> str:
    points = [
        Point(
            row.temperature,
            row.total_trips,
            f"{row.hour:{_HOUR_FORMAT}}: {row.total_trips:,} at {row.temperature:g} °C",
        )
        for row in rows
    ]
    trend_line = [
        Point(row.temperature, row.fitted, "")
        for row in _filter_finite_rows(rows, "fitted")
    ]
    legend = '<p><i class="dot-key"></i>one hour'
    if trend_line:
        legend += f'<i class="trend-key"></i>least-squares line, {rows[0].slope:+,.2f} trips per °C'
    return f"{charts.scatter_chart(points, trend_line, '{:g} °C'.format)}{legend}</p>"


def _render_day_profile(rows: Sequence[Row]) -> str:
    points = [
        Point(
            row.hour_of_day,
            row.avg_trips,
            f"{row.hour_of_day:02}:00: {row.avg_trips:,.1f}",
        )
        for row in rows
    ]
    return charts.column_chart(points, "{:g} h".format)


def _render_boroughs(rows: Sequence[Row]) -> str:
    sorted_rows = sorted(rows, key=lambda row: -row.bar_order)
    bars = [(row.pickup_borough, row.total_trips, row.label) for row in sorted_rows]
    return charts.bar_chart(bars, AXIS_HEADROOM * sorted_rows[0].total_trips)
