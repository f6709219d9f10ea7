"""Parse CSV records stored in a string column.

Spark's ``from_csv`` silently accepts an unterminated quote, so a truncated line can look like a
valid record. These expressions detect that case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import ColumnOrName, as_column

# Possessive quantifiers never backtrack, which keeps matching linear on fields of any length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'[^,"]++(?:"[^,"]*+"[^,"]*+)*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD}|)"

_DECIMAL_NUMBER = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
_DIGITS = r"\A\d{1,18}\z"


def split_record(line: ColumnOrName, num_fields: int) -> Column:
    """Split ``line`` into unquoted fields, converting empty fields to null.

    Returns null unless ``line`` is a well-formed record with exactly ``num_fields`` fields.
    """
    line = as_column(line)
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, or return null. A plain cast would also accept ``NaN`` or ``1f``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a bigint, returning null unless it consists of 1 to 18 ASCII digits."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))
