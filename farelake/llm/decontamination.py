"""Detect benchmark contamination in training documents using spaced seeds.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions,
so a passage still matches when some of its words are substituted. Each seed hit gives a candidate
alignment between a benchmark item and a document. Only documents with hits are read again, to verify
those alignments word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    drop_documents,
    keep_documents,
    read_table,
    materialize_decisions,
    select_texts,
)
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import materialize

# Unicode letters, combining marks and digits. Matching ignores case, punctuation and whitespace.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# At least one of these masks is guaranteed to hit when 11 of 13 consecutive words match, or when
# 70% of an item matches with at least eight matching words.
SEED_MASKS = ("1111", "11011", "11101")


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for accepting a candidate alignment as an overlap.

    Either ``window`` consecutive words must match with at most ``substitutions`` mismatches, or at
    least ``item_share`` of the item must match with at least ``min_words`` matching words. Items
    shorter than ``min_words`` are insufficient evidence of contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    item_share: float = 0.7
    min_words: int = 8


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0)


def _generate_seeds(df: DataFrame, key_col: str, masks: Sequence[str]) -> DataFrame:
    """Return one row per key, word ``position`` and mask. ``seed`` is null if the mask runs past the last word."""
    last_position_expr = f"greatest(size(words) - {min(map(len, masks))}, 0)"
    positions_df = df.selectExpr(
        key_col, "words", f"explode(sequence(0, {last_position_expr})) AS position"
    )
    position = F.col("position")
    seeds = [
        F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(
                F.lit(mask_id),
                *(
                    F.get("words", position + i)
                    for i, bit in enumerate(mask)
                    if bit == "1"
                ),
            ),
        )
        for mask_id, mask in enumerate(masks)
    ]
    return positions_df.select(
        key_col, "position", F.explode(F.array(*seeds)).alias("seed")
    )


def _verify_alignments(
    alignments_df: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Compare ``item_words`` with ``words`` at offset ``diagonal`` and keep the alignments that meet ``thresholds``."""
    matches_expr = "filter(sequence(0, size(item_words) - 1), at -> item_words[at] = get(words, diagonal + at))"
    min_matches = thresholds.window - thresholds.substitutions
    window_condition = f"exists(transform(equal, (at, n) -> get(equal, n + {min_matches - 1}) - at), gap -> gap < {thresholds.window})"
    coverage_condition = f"size(equal) >= greatest({thresholds.min_words}, {thresholds.item_share} * size(item_words))"
    # Explode a single-element array so Spark evaluates the comparison once instead of at every reference.
    compared_df = alignments_df.selectExpr(
        "doc_id",
        "item",
        "item_words",
        "diagonal",
        f"explode(array({matches_expr})) AS equal",
    )
    return compared_df.filter(f"{coverage_condition} OR {window_condition}").selectExpr(
        "doc_id",
        "item",
        "bigint(diagonal + array_min(equal)) AS start_word",
        "bigint(diagonal + array_max(equal) + 1) AS end_word",
        "bigint(size(equal)) AS matched_words",
        "size(equal) / size(item_words) AS item_share",
    )


def find_benchmark_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    masks: Sequence[str] = SEED_MASKS,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row per occurrence of a benchmark item (``item_id``, ``text``) in a document.

    ``start_word`` and ``end_word`` give the matched span (zero-based, end exclusive). ``matched_words``
    counts the matching words, and ``item_share`` is the fraction of the item they cover. Items with
    identical words are deduplicated for the search, but each ``item_id`` is reported.
    Null and empty texts never match, and duplicate rows in either input do not affect the result.
    """
    items_df = benchmark_df.select("item_id", _words("text").alias("words")).filter(
        F.size("words") >= thresholds.min_words
    )
    items_df = materialize(items_df.withColumn("item", F.xxhash64("words")).distinct())
    unique_items_df = items_df.select("item", "words").distinct()
    item_seeds_df = materialize(
        _generate_seeds(unique_items_df, "item", masks)
        .dropna()
        .withColumnRenamed("position", "place")
    )

    texts_df = select_texts(docs_df)
    doc_seeds_df = _generate_seeds(
        texts_df.withColumn("words", _words("text")), "doc_id", masks
    )
    hits_df = lookup_join(doc_seeds_df, item_seeds_df, "seed", "inner")
    diagonals_df = materialize(
        hits_df.selectExpr("doc_id", "item", "position - place AS diagonal").distinct()
    )

    candidates_df = keep_documents(texts_df, diagonals_df).select(
        "doc_id", _words("text").alias("words")
    )
    alignments_df = lookup_join(
        diagonals_df,
        unique_items_df.withColumnRenamed("words", "item_words"),
        "item",
        "inner",
    )
    overlaps_df = _verify_alignments(
        candidates_df.join(alignments_df, "doc_id"), thresholds
    )
    return (
        lookup_join(overlaps_df, items_df.select("item", "item_id"), "item", "inner")
        .drop("item")
        .distinct()
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    masks: Sequence[str] = SEED_MASKS,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, the matched item count and the largest overlap.

    Documents without text are never flagged, and an empty benchmark flags no documents.
    """
    overlap_stats_df = (
        find_benchmark_overlaps(docs_df, benchmark_df, masks, thresholds)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("matched_words").alias("matched_words"),
            F.max("item_share").alias("item_share"),
        )
    )
    doc_stats_df = (
        select_texts(docs_df)
        .select("doc_id")
        .distinct()
        .join(overlap_stats_df, "doc_id", "left")
        .fillna(0)
    )
    return doc_stats_df.selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "matched_words",
        "item_share",
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows that contain a benchmark item, along with any rows that share their ``doc_id``."""
    contaminated_ids_df = materialize_decisions(
        docs_df.sparkSession,
        lambda: find_benchmark_overlaps(docs_df, benchmark_df)
        .select("doc_id")
        .distinct(),
    )
    return drop_documents(docs_df, contaminated_ids_df)


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    return flag_contaminated(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
