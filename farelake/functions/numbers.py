"""Number formatting and safe arithmetic that returns null on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import ColumnOrName, as_column

INFINITY = float("inf")


def is_finite(value: ColumnOrName) -> Column:
    """Check that ``value`` is neither infinite nor NaN. Spark orders NaN above every number."""
    return F.abs(value) < INFINITY


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round half to even, matching NumPy. Adding zero normalizes ``-0.0`` to ``0.0``."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0


def format_count_with_percent(count: ColumnOrName, percentage: ColumnOrName) -> Column:
    """Format a count and percentage like ``12,345 (6.7%)``, regardless of locale.

    ``format_number`` applies half-even rounding to the exact binary value; ``format_string`` does not.
    """
    return F.concat(
        F.format_number(count, 0),
        F.lit(" ("),
        F.format_number(percentage, 1),
        F.lit("%)"),
    )
