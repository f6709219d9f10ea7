"""Deterministic, exact-size stratified sampling based on row values and independent of row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.dedup import is_duplicate_candidate
from farelake.operators.lookup import lookup_join
from farelake.operators.series import running_total
from farelake.storage.scratch import materialize

COPIES_PER_CHUNK = 65_536
DRAWS_PER_BLOCK = 65_536
# The probability that the initial cutoff undersamples a stratum is below exp(-CUTOFF_SAFETY).
CUTOFF_SAFETY = 20


def stratified_sample(
    df: DataFrame, strata: Sequence[str], downsample_factor: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``downsample_factor``) of each stratum's n rows, adding ``stratum_rows`` and ``weight``.

    Each row gets a pseudorandom score by hashing its values, with duplicates scored independently, and the
    lowest scores are selected. Only duplicate candidates and rows scoring below a cutoff are shuffled.
    Ranking is done in blocks to avoid sorting a stratum in a single task. If the cutoff undersamples any
    stratum, all rows are ranked instead. The ``strata`` columns must not be null.
    """
    sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    sizes = materialize(
        sizes.withColumn(
            "_wanted",
            F.expr(f"(stratum_rows + {downsample_factor - 1}) div {downsample_factor}"),
        )
    )
    with_sizes = lookup_join(
        df.withColumn("_may_repeat", is_duplicate_candidate(df, df.columns)),
        sizes,
        strata,
        "inner",
    )

    oversample_size = f"_wanted + {CUTOFF_SAFETY} + sqrt({CUTOFF_SAFETY} * ({CUTOFF_SAFETY} + 2 * _wanted))"
    candidates = materialize(
        _sample_below_cutoff(
            with_sizes, df.columns, f"({oversample_size}) / stratum_rows", seed
        )
    )
    candidate_counts = sizes.join(
        candidates.groupBy(*strata).count(), list(strata), "left"
    )
    if not candidate_counts.filter("nvl(count, 0) < _wanted").isEmpty():
        candidates = materialize(
            _sample_below_cutoff(with_sizes, df.columns, "1", seed)
        )

    block = F.expr(f"floor(_draw * stratum_rows / {DRAWS_PER_BLOCK})")
    ranked = running_total(
        candidates, F.lit(1), block, ["_draw", *df.columns], by=strata
    )
    sampled = ranked.filter("running_total <= _wanted")
    return sampled.select(
        *df.columns, "stratum_rows", F.expr("stratum_rows / _wanted AS weight")
    )


def _sample_below_cutoff(
    df: DataFrame, columns: Sequence[str], cutoff: str, seed: int
) -> DataFrame:
    """Return rows whose ``_draw`` score in [0, 1) is below ``cutoff``, scoring each duplicate independently."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)

    def score_sql(copy_index: str) -> str:
        return f"shiftrightunsigned(xxhash64({seed}, {hash_inputs}, {copy_index}), 11) / pow(2, 53)"

    # Enumerate duplicates in chunks so that a heavily duplicated row does not cause task skew.
    start_index = f"_chunk * {COPIES_PER_CHUNK}"
    end_index = f"least({start_index} + {COPIES_PER_CHUNK}, _copies) - 1"
    return (
        df.filter(f"_may_repeat OR {score_sql('0L')} < {cutoff}")
        .groupBy(*columns, "stratum_rows", "_wanted")
        .agg(F.count("*").alias("_copies"))
        .selectExpr(
            "*", f"explode(sequence(0, (_copies - 1) div {COPIES_PER_CHUNK})) AS _chunk"
        )
        .repartition("_chunk", *columns)
        .selectExpr("*", f"explode(sequence({start_index}, {end_index})) AS _copy")
        .withColumn("_draw", F.expr(score_sql("_copy")))
        .filter(f"_draw < {cutoff}")
        .drop("_copies", "_chunk", "_copy")
    )
