"""Corpus table access and the pre- and post-processing steps shared by document operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.lookup import lookup_join
from farelake.session import held_setting, release_native_memory
from farelake.sources.folder import SourceFolder
from farelake.storage.scratch import materialize, releasing_scratch, scratch_folder

# Matches one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(SourceFolder(spark, source_dir).path(name))


def text_columns(docs: DataFrame, *attributes: str) -> list[Column]:
    """Return ``text`` and ``attributes`` as string columns. Null text becomes empty; missing attributes are null."""
    extra_cols = [
        (F.col(name) if name in docs.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in attributes
    ]
    return [
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    ]


def select_texts(docs: DataFrame, *attributes: str) -> DataFrame:
    """Select ``doc_id`` and :func:`text_columns`, dropping rows with a null ID."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, *text_columns(docs, *attributes)).filter(
        "doc_id IS NOT NULL"
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quote_column_names(docs: DataFrame) -> list[str]:
    """Backtick-quote the column names of ``docs`` so names with special characters can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, since several copies of each are held off-heap."""
    return held_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def materialize_decisions(
    spark: SparkSession, compute_decisions: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_decisions`` and clean up its intermediate counts, signatures and links."""
    path = scratch_folder(spark)
    with releasing_scratch(spark), limit_arrow_batch_size(spark):
        decisions = compute_decisions()
        decisions.write.parquet(path)
    release_native_memory(spark)
    return spark.read.schema(decisions.schema).parquet(path)


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``selected``, preserving all columns."""
    return lookup_join(docs, selected.select("doc_id"), "doc_id", "left_semi").select(
        quote_column_names(docs)
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is null or in ``rejected``, preserving all columns.

    Filters reject far fewer documents than they keep, so broadcasting the rejected IDs scales to a much larger corpus.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    return lookup_join(
        docs_with_id, rejected.select("doc_id"), "doc_id", "left_anti"
    ).select(quote_column_names(docs))


def _keep_longest_per_id(docs: DataFrame) -> DataFrame:
    document = F.col("document")
    longest_first = Window.partitionBy(document.doc_id).orderBy(
        F.length(document.text).desc(), document.cast("string")
    )
    ranked = docs.select(F.struct("*").alias("document")).withColumn(
        "rank", F.row_number().over(longest_first)
    )
    return ranked.filter("rank = 1").select("document.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the longest text and breaking ties by row values.

    Duplicates are detected from the IDs alone, so text is shuffled only for duplicated IDs.
    """
    duplicate_ids = materialize(
        select_texts(docs).groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    return drop_documents(docs, duplicate_ids).union(
        _keep_longest_per_id(keep_documents(docs, duplicate_ids))
    )
