"""Preprocess raw documents into token shards for language model training.

Each stage takes the SparkSession, the output of the previous stage and the raw table directory. Each
result is materialized before the next stage reads it, so a failure loses at most one stage of work.
All stages except the last are filters that preserve the input schema and row values. Rows with a null
``doc_id`` are dropped, and empty input produces empty output. For duplicate IDs, near-duplicate
removal and source mixing use the row with the longest text.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.corpus import read_table
from farelake.llm.decontamination import drop_contaminated
from farelake.llm.minhash import drop_near_duplicates
from farelake.llm.mixing import STANDARD_RECIPE, select_mixture_documents
from farelake.llm.quality_rules import drop_rejected
from farelake.llm.token_shards import write_token_shards
from farelake.storage.scratch import materialize, new_folder_path

# Approximate the target weights by downsampling to 80%, since upsampling would reintroduce duplicates.
RECIPE = replace(STANDARD_RECIPE, budget=0.8, max_epochs=1)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or outside its perplexity range."""
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest ID. All texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null or empty texts and duplicate rows are preserved."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents within each source's token budget, one per ID. A null source or language counts as unknown."""
    return select_mixture_documents(docs, RECIPE)


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token shards to ``path`` or a new shared directory and return the manifest.

    Null text is encoded as a single end-of-document token.
    """
    return write_token_shards(docs, path or new_folder_path(spark)).manifest()


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return each retained document's start offset in the shards at ``path``."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, output_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(output_stage(spark, docs, sf_dir, path))
