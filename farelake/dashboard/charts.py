"""Render the dashboard charts as inline SVG, with a tooltip on every data point."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from html import escape
from typing import NamedTuple

WIDTH, HEIGHT = 560, 300
LEFT = 64
RIGHT = WIDTH - 28
TOP = 12
BOTTOM = HEIGHT - 28
LABEL_WIDTH = 104
BAR_THICKNESS = 24


class Point(NamedTuple):
    x: float
    y: float
    tooltip: str


class _Axis:
    """Linear scale from data values to pixels, with about five ticks at multiples of 1, 2 or 5."""

    def __init__(
        self, values: Sequence[float], first_pixel: float, last_pixel: float
    ) -> None:
        self._low = min(values)
        span = max(values) - self._low or 1
        self._first_pixel = first_pixel
        self._pixels_per_unit = (last_pixel - first_pixel) / span
        magnitude = 10 ** math.floor(math.log10(span / 6))
        step = next(
            magnitude * factor
            for factor in (1, 2, 5, 10)
            if magnitude * factor >= span / 6
        )
        self.ticks = [
            step * n
            for n in range(
                math.ceil(self._low / step), math.floor((self._low + span) / step) + 1
            )
        ]

    def __call__(self, value: float) -> float:
        return round(self._first_pixel + (value - self._low) * self._pixels_per_unit, 1)


def _render_svg(elements: Iterable[str], height: float = HEIGHT) -> str:
    return f'<svg viewBox="0 0 {WIDTH} {height}" role="img">{"".join(elements)}</svg>'


def _render_shape(
    tag: str, css_class: str, tooltip: str = "", **geometry: float | str
) -> str:
    attributes = " ".join(f'{name}="{value}"' for name, value in geometry.items())
    title = f"<title>{escape(tooltip)}</title>" if tooltip else ""
    return f'<{tag} class="{css_class}" {attributes}>{title}</{tag}>'


def _render_text(x: float, y: float, text: str, anchor: str) -> str:
    return f'<text x="{x}" y="{y + 4}" text-anchor="{anchor}">{escape(text)}</text>'


def _build_axes(
    points: Sequence[Point], x_formatter: Callable[[float], str], inset: float = 0
) -> tuple[_Axis, _Axis, list[str]]:
    """Return axes scaled to ``points``, with their grid lines and labels. The y-axis always includes zero."""
    x = _Axis([point.x for point in points], LEFT + inset, RIGHT - inset)
    y = _Axis([0, *(point.y for point in points)], BOTTOM, TOP)
    grid = [
        _render_shape("line", "grid", x1=LEFT, x2=RIGHT, y1=y(tick), y2=y(tick))
        for tick in y.ticks
    ]
    y_labels = [
        _render_text(LEFT - 8, y(tick), f"{tick:,g}", "end") for tick in y.ticks
    ]
    x_labels = [
        _render_text(x(tick), BOTTOM + 14, x_formatter(tick), "middle")
        for tick in x.ticks
    ]
    return x, y, grid + y_labels + x_labels


def _render_polyline(
    points: Sequence[Point], x: _Axis, y: _Axis, css_class: str
) -> str:
    return _render_shape(
        "polyline",
        css_class,
        points=" ".join(f"{x(point.x)},{y(point.y)}" for point in points),
    )


def line_chart(points: Sequence[Point], x_formatter: Callable[[float], str]) -> str:
    x, y, axis_elements = _build_axes(points, x_formatter)
    hover_targets = [
        _render_shape(
            "circle", "target", point.tooltip, cx=x(point.x), cy=y(point.y), r=5
        )
        for point in points
    ]
    return _render_svg(
        [
            *axis_elements,
            _render_polyline(sorted(points), x, y, "series"),
            *hover_targets,
        ]
    )


def scatter_chart(
    points: Sequence[Point], trend: Sequence[Point], x_formatter: Callable[[float], str]
) -> str:
    x, y, axis_elements = _build_axes([*points, *trend], x_formatter, inset=6)
    markers = [
        _render_shape("circle", "dot", point.tooltip, cx=x(point.x), cy=y(point.y), r=4)
        for point in points
    ]
    return _render_svg(
        [
            *axis_elements,
            *markers,
            _render_polyline([min(trend), max(trend)] if trend else [], x, y, "trend"),
        ]
    )


def column_chart(points: Sequence[Point], x_formatter: Callable[[float], str]) -> str:
    x, y, axis_elements = _build_axes(points, x_formatter, inset=10)
    columns = [
        _render_shape(
            "rect",
            "bar",
            point.tooltip,
            x=x(point.x) - 8,
            y=y(point.y),
            width=16,
            height=BOTTOM - y(point.y),
            rx=2,
        )
        for point in points
    ]
    return _render_svg([*axis_elements, *columns])


def bar_chart(bars: Sequence[tuple[str, float, str]], axis_max: float) -> str:
    """Render ``(name, value, label)`` tuples as horizontal bars, from top to bottom."""
    x = _Axis([0, axis_max], LABEL_WIDTH, WIDTH - LABEL_WIDTH / 2)
    row_height = BAR_THICKNESS + 12
    elements = []
    for index, (name, value, label) in enumerate(bars):
        top = TOP + index * row_height
        size = {"width": x(value) - LABEL_WIDTH, "height": BAR_THICKNESS}
        elements += [
            _render_text(LABEL_WIDTH - 8, top + BAR_THICKNESS / 2, name, "end"),
            _render_shape(
                "rect", "bar", f"{name}: {label}", x=LABEL_WIDTH, y=top, rx=2, **size
            ),
            _render_text(x(value) + 6, top + BAR_THICKNESS / 2, label, "start"),
        ]
    return _render_svg(elements, max(HEIGHT, TOP + len(bars) * row_height))


def heatmap(names: Sequence[str], cells: Mapping[tuple[str, str], float | None]) -> str:
    """Render a square heatmap of values in [-1, 1] on a diverging cool-to-warm scale that fades toward zero."""
    width = (RIGHT - LABEL_WIDTH) // len(names)
    height = (BOTTOM - TOP) // len(names)
    elements = []
    for row, row_name in enumerate(names):
        elements.append(
            _render_text(LABEL_WIDTH - 8, TOP + (row + 0.5) * height, row_name, "end")
        )
        elements.append(
            _render_text(
                LABEL_WIDTH + (row + 0.5) * width, BOTTOM + 14, row_name, "middle"
            )
        )
        for column, column_name in enumerate(names):
            value = cells.get((column_name, row_name))
            intensity, label = (0, "n/a") if value is None else (value, f"{value:.2f}")
            box = {
                "x": LABEL_WIDTH + column * width,
                "y": TOP + row * height,
                "width": width - 2,
                "height": height - 2,
            }
            tooltip = f"{row_name} and {column_name}: {label}"
            elements += [
                _render_shape("rect", "neutral", **box),
                _render_shape(
                    "rect",
                    "warm" if intensity > 0 else "cool",
                    tooltip,
                    opacity=f"{abs(intensity):.2f}",
                    **box,
                ),
                f'<g class="value">{_render_text(box["x"] + width / 2, box["y"] + height / 2, label, "middle")}</g>',
            ]
    return _render_svg(elements)
