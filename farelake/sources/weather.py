"""Parse JSON weather responses into parallel arrays and flatten them to one row per hour."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import (
    TIMESTAMP_PATTERN,
    add_hours,
    from_gmt,
    parse_time_label,
    to_gmt,
)
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.nested import POSITION, join_child_tables, zip_lists
from farelake.operators.shape import repartition_if_small
from farelake.sources.schemas import (
    HOURLY_TYPE,
    POINT,
    POINT_HOUR_COLUMNS,
    READINGS,
    RESPONSE_COLUMNS,
    WEATHER_DOCUMENT_COLUMNS,
    WEATHER_LISTS,
)
from farelake.storage.scratch import ddl

# Timestamp format for stored weather documents. Spark's default would drop microseconds.
_JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_odd",
}
# Random JSON key that cannot collide with a key in a response body.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Ordering columns that determine the latest entry for a point and time.
VERSION_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    POSITION: "bigint",
}
INVALID_RESPONSE_COLUMNS = {**RESPONSE_COLUMNS, "problem": "string", "body": "string"}


def write_weather_documents(documents: DataFrame, path: str) -> None:
    documents.write.options(timestampNTZFormat=_JSON_TIME, maxRecordsPerFile=1000).json(
        path
    )


def read_weather_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read response files containing a single (possibly multiline) JSON object, a JSON array or JSON Lines.

    The weather API does not send a ``response_id``. Missing IDs are generated in order of ``fetched_at``,
    file path and position in the file, so that later fetches take precedence.
    """
    is_jsonl = r"json_object_keys(regexp_extract(value, r'\S[^\n]*', 0)) IS NOT NULL"
    raw_json = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path",
        rf"posexplode(IF({is_jsonl}, split(value, '\n'), array(value))) AS (place, text)",
    )
    options = {"mode": "FAILFAST", "timestampNTZFormat": _JSON_TIME}
    parsed = F.from_json(
        "text", f"array<struct<{ddl(WEATHER_DOCUMENT_COLUMNS)}>>", options
    )
    documents = raw_json.filter(r"text RLIKE r'\S'").select(
        "file_path", "place", F.posexplode(parsed)
    )
    epoch_seconds = "nvl(bigint(col.fetched_at - TIMESTAMP_NTZ '1970-01-01'), 0)"
    row_number = f"row_number() OVER (PARTITION BY {epoch_seconds} ORDER BY col.fetched_at, file_path, place, pos)"
    response_id = F.expr(
        f"nvl(col.response_id, {epoch_seconds} * 10000000 + {row_number})"
    )
    return documents.select(
        F.col("col").withField("response_id", response_id).alias("document")
    ).select("document.*")


def _parse_in_envelope(hourly_type: str) -> Column:
    """Parse ``body`` wrapped in an array with a trailing sentinel, setting ``_odd`` if it does not match the schema.

    ``from_json`` ignores content after the first JSON value. The sentinel detects this: it is the second
    array element only if the body has no trailing content.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "body", F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<hourly: {hourly_type}, {_SENTINEL}: boolean>>, _odd string"
    return F.from_json(envelope, schema, _STRICT_JSON)


def _lenient_lists_sql() -> str:
    """Build SQL that extracts the hourly arrays from ``_variant``, replacing non-numeric readings with null."""

    def build_array_sql(name: str, data_type: str) -> str:
        if data_type == "string":
            return f"try_variant_get(_variant, '$.hourly.{name}', 'array<string>') AS {name}"
        number = "IF(schema_of_variant(item) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast(item AS DOUBLE), NULL)"
        return f"transform(try_variant_get(_variant, '$.hourly.{name}', 'array<variant>'), item -> {number}) AS {name}"

    return f"struct({', '.join(build_array_sql(*field) for field in WEATHER_LISTS.items())})"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each raw ``body`` into ``hourly`` arrays and flag invalid responses in ``problem``.

    ``problem`` is ``unreadable`` if the body is not exactly one valid JSON object, ``no_data`` if it
    has no time array, and null otherwise. ``body`` is retained only for invalid responses.

    The rare bodies that do not match the schema go through a slower fallback parser, which nulls
    individual readings of the wrong type instead of the whole array.
    """
    # Wrap the parser in a generator so it runs once per row; a plain column is re-evaluated for every filter on it.
    parse_expr = F.explode(F.array(_parse_in_envelope(HOURLY_TYPE)))
    parsed = repartition_if_small(responses, "response_id").withColumn(
        "_typed", parse_expr
    )
    fallbacks = {
        "_untyped": _parse_in_envelope("string"),
        "_variant": F.try_parse_json("body"),
    }
    reparsed = parsed.withColumns(
        {
            name: F.when(F.isnotnull("_typed._odd"), expr)
            for name, expr in fallbacks.items()
        }
    )

    def is_single_object(envelope: str) -> str:
        items = f"{envelope}.{_SENTINEL}"
        return f"({envelope}._odd IS NULL AND get({items}, 1).{_SENTINEL} AND get({items}, 0) IS NOT NULL)"

    extracted = reparsed.selectExpr(
        *RESPONSE_COLUMNS,
        "body",
        f"{is_single_object('_typed')} OR {is_single_object('_untyped')} AS _readable",
        f"if(_typed._odd IS NULL, get(_typed.{_SENTINEL}, 0).hourly, {_lenient_lists_sql()}) AS hourly",
    )
    problem_sql = "CASE WHEN _readable IS NOT TRUE THEN 'unreadable' WHEN hourly.time IS NULL THEN 'no_data' END"
    return extracted.withColumn("problem", F.expr(problem_sql)).selectExpr(
        *RESPONSE_COLUMNS,
        "if(problem IS NULL, hourly, NULL) AS hourly",
        "problem",
        "if(problem IS NULL, NULL, body) AS body",
    )


def explode_hourly_entries(
    responses: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode ``hourly`` to one row per array position with a valid timestamp, retaining ``keep_columns``."""
    arrays = {
        "label": "hourly.time",
        "temperature": "hourly.temperature_2m",
        "precipitation": "hourly.precipitation",
    }
    exploded = zip_lists(responses, keep_columns, arrays).filter(
        F.col("label").rlike(TIMESTAMP_PATTERN)
    )
    entries = exploded.withColumn(
        "observation_time", F.col("label").try_cast("timestamp_ntz")
    ).drop("label")
    return entries.filter("observation_time IS NOT NULL")


def join_hourly_lists(
    parent_id: str, times: DataFrame, temperatures: DataFrame, precipitations: DataFrame
) -> DataFrame:
    """Left join the readings to ``times`` on parent ID and array position."""
    joined = join_child_tables(
        parent_id,
        {"label": times, "temperature": temperatures, "precipitation": precipitations},
    )
    return joined.select(
        parent_id,
        POSITION,
        parse_time_label("label").alias("observation_time"),
        *READINGS,
    )


def get_latest_per_hour(entries: DataFrame) -> DataFrame:
    """Build the weather lookup from the latest response for each ``hour``, even if its readings are null.

    Responses overlap, so without deduplication the join to trips would fan out.
    """
    valid_entries = entries.withColumnRenamed("observation_time", "hour").filter(
        "hour IS NOT NULL"
    )
    return deduplicate_by_key(
        valid_entries, ["hour"], ["response_id", POSITION]
    ).select("hour", *READINGS)


def city_weather(documents: DataFrame) -> DataFrame:
    """Build the hourly weather lookup from parsed responses for the city's reference point."""
    return get_latest_per_hour(explode_hourly_entries(documents, ["response_id"]))


def to_local_time(weather: DataFrame, time_zone: str) -> DataFrame:
    """Re-key the weather lookup by local ``hour`` to avoid converting every trip timestamp.

    At DST transitions, the hour skipped in spring gets the next hour's readings, and the hour repeated
    in autumn gets those of its first occurrence.
    """
    local_hour = from_gmt("hour", time_zone)
    candidates = weather.withColumn(
        "_local", F.explode(F.array(local_hour, add_hours(local_hour, -1)))
    )
    return candidates.filter(to_gmt("_local", time_zone) == F.col("hour")).selectExpr(
        "_local AS hour", *READINGS
    )


def versioned_entries(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into hourly entries by point, with a ``<reading>_version`` per non-null reading."""
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    return explode_hourly_entries(responses, list(RESPONSE_COLUMNS)).selectExpr(
        *POINT_HOUR_COLUMNS,
        *(
            f"if({reading} IS NOT NULL, {version}, NULL) AS {reading}_version"
            for reading in READINGS
        ),
        "fetched_at AS last_fetched_at",
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest non-null value of each reading per point and time.

    Accepts the output of :func:`versioned_entries` or earlier results of this function.
    """
    # This is a sort-based aggregation. With the point as the leading key, each response is already a sorted run.
    return readings.groupBy(*POINT, "observation_time").agg(
        *(
            F.max_by(reading, f"{reading}_version").alias(reading)
            for reading in READINGS
        ),
        *(
            F.max(f"{reading}_version").alias(f"{reading}_version")
            for reading in READINGS
        ),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def point_weather(responses: DataFrame) -> DataFrame:
    """Parse raw ``responses`` and return the latest non-null readings per point and ``observation_time``."""
    return get_latest_readings(versioned_entries(parse_responses(responses))).select(
        *POINT_HOUR_COLUMNS
    )
