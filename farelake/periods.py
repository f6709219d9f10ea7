"""Date ranges for loads and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import add_hours, timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive), in 24-hour wall-clock days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"a period must end after it starts, got {self}")

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a date range such as ``2024-01-01..2024-02-01``."""
        start, end = text.split("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1), date(day.year + day.month // 12, day.month % 12 + 1, 1)
        )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @property
    def hours(self) -> int:
        return (self.end - self.start).days * 24

    @property
    def weeks(self) -> int:
        """The length in weeks, for reports that need each day of the week equally represented."""
        weeks, extra_days = divmod((self.end - self.start).days, 7)
        if extra_days:
            raise ValueError(f"{self} is not a whole number of weeks")
        return weeks

    def contains(self, time_col: str) -> Column:
        """Return a predicate that checks whether ``time_col`` falls within the period."""
        return F.expr(
            f"{time_col} >= TIMESTAMP_NTZ '{self.start}' AND {time_col} < TIMESTAMP_NTZ '{self.end}'"
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``hour`` of the period."""
        return spark.range(self.hours).select(
            add_hours(timestamp_ntz_literal(self.start), F.col("id")).alias("hour")
        )


JANUARY_2024 = Period(date(2024, 1, 1), date(2024, 2, 1))
FIRST_QUARTER_2024 = Period(date(2024, 1, 1), date(2024, 4, 1))
