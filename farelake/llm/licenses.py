"""Detect license text in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the template positions with the same hash. All
matches from a verbatim copy of a template lie on one *diagonal*: the document position minus the
template position. An inserted or deleted word shifts later matches to an adjacent diagonal, so nearby
diagonals are merged into one span before it is verified. Only matches are shuffled, never document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.corpus import ascii_lower, read_table, select_texts
from farelake.llm.license_templates import TEMPLATES, LicenseTemplate
from farelake.storage.scratch import create_literal_df, materialize

# One or more digits, lowercase ASCII letters or non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limits the size of the broadcast template table. All published licenses combined are well below this.
MAX_TEMPLATE_NGRAMS = 2_000_000

_NGRAM_COLUMNS = {
    "template": "int",
    "label": "string",
    "exact": "boolean",
    "template_words": "int",
    "place": "int",
    "gram": "array<string>",
}
_TEMPLATE_COLUMNS = ["template", "label", "exact", "template_words"]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if len(words) < ngram_size:
            raise ValueError(
                f"a template of {template.label} has fewer than {ngram_size} words"
            )
        metadata = (template_id, template.label, template.exact, len(words))
        rows += [
            (*metadata, start, words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
    if len(rows) > MAX_TEMPLATE_NGRAMS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_NGRAMS} words; scan for them in parts"
        )
    return create_literal_df(spark, rows, _NGRAM_COLUMNS).withColumn(
        "gram_hash", F.xxhash64("gram")
    )


def _match_ngrams_by_diagonal(
    docs_df: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Collect the matching template positions (``places``) per document, template and diagonal.

    Matches are checked against the actual words to rule out hash collisions. Each document also gets a
    sentinel row from position -1 with a null template, so the same scan yields its word count.
    """
    words_df = select_texts(docs_df).select(
        "doc_id",
        F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    positions_df = words_df.selectExpr(
        "*",
        f"explode(sequence(-1, greatest(size(words) - {ngram_size}, -1))) AS position",
    )
    ngram = [F.get("words", F.col("position") + offset) for offset in range(ngram_size)]
    candidates_df = positions_df.withColumn(
        "gram_hash", F.when(F.col("position") >= 0, F.xxhash64(*ngram))
    ).join(
        F.broadcast(
            _build_template_ngrams(docs_df.sparkSession, templates, ngram_size)
        ),
        "gram_hash",
        "left",
    )
    verified_df = candidates_df.filter(
        (F.col("position") < 0)
        | F.when(F.col("gram").isNotNull(), F.col("gram") == F.array(*ngram))
    )
    return verified_df.groupBy(
        "doc_id", *_TEMPLATE_COLUMNS, F.expr("position - place AS diagonal")
    ).agg(F.expr("max(size(words)) AS n_words"), F.expr("collect_set(place) AS places"))


def _spans(
    matches_df: DataFrame, ngram_size: int, max_drift: int, min_coverage: float
) -> DataFrame:
    diagonals_df = matches_df.filter("template IS NOT NULL").selectExpr(
        "*",
        f"array_distinct(flatten(transform(places, place -> sequence(place, place + {ngram_size - 1})))) AS covered",
        f"size(places) = template_words - {ngram_size - 1} AS complete",
    )
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    # A complete match forms its own span, so back-to-back copies are not merged.
    continues_span = (
        (F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_drift)
        & ~F.col("complete")
        & ~F.lag("complete").over(diagonal_window)
    )
    with_span_ids_df = (
        diagonals_df.filter("complete OR NOT exact")
        .withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(diagonal_window))
    )
    spans_df = with_span_ids_df.groupBy("doc_id", *_TEMPLATE_COLUMNS, "span").agg(
        F.expr("bigint(min(diagonal + array_min(covered))) AS start_word"),
        F.expr("bigint(max(diagonal + array_max(covered)) + 1) AS end_word"),
        F.expr("size(array_distinct(flatten(collect_list(covered)))) AS matched_words"),
    )
    coverage_expr = (
        "matched_words / greatest(template_words, end_word - start_word) AS coverage"
    )
    scored_df = spans_df.selectExpr(
        "doc_id", "label", "exact", "start_word", "end_word", coverage_expr
    )
    return scored_df.filter(F.col("coverage") >= min_coverage)


def _concat_distinct_labels(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Return one row per document with its license matches.

    ``spans`` lists each match with its word range (zero-based, end exclusive), label and ``coverage``:
    the matched word count divided by the template length or span length, whichever is greater. Diagonals
    at most ``max_drift`` apart are merged into one span, which must reach ``min_coverage``. ``labels`` holds
    the distinct labels, sorted and comma-separated, and ``score`` is the highest coverage, or 0 if nothing
    matches. For exact templates only, ``n_base`` counts the matches, ``first_word`` and ``last_word`` are
    their minimum and maximum start positions (null if there are none), and ``base_labels`` holds their labels.

    Null or empty text has no words and no matches. Rows with the same ``doc_id`` produce one output row.
    """
    matches_df = materialize(_match_ngrams_by_diagonal(docs_df, templates, ngram_size))
    word_counts_df = matches_df.filter("template IS NULL").select("doc_id", "n_words")
    combined_df = _spans(matches_df, ngram_size, max_drift, min_coverage).unionByName(
        word_counts_df, allowMissingColumns=True
    )
    exact_match_start = F.when(F.col("exact"), F.col("start_word"))
    span = F.when(
        F.col("label").isNotNull(),
        F.struct("start_word", "end_word", "label", "coverage"),
    )
    return combined_df.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count(exact_match_start).alias("n_base"),
        F.min(exact_match_start).alias("first_word"),
        F.max(exact_match_start).alias("last_word"),
        _concat_distinct_labels(F.when(F.col("exact"), F.col("label"))).alias(
            "base_labels"
        ),
        _concat_distinct_labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(span)).alias("spans"),
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, allowing for edits to the license text."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
