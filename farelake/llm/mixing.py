"""Mix sources to target weights by allocating a token budget across a domain, language and source hierarchy.

Each node splits its budget among its children by weight. A child that cannot fill its allocation
within the epoch limit is capped at its capacity, and the shortfall is redistributed to its siblings.
Only the shortfall they cannot cover goes to the parent's siblings. Each leaf then samples its documents
epoch by epoch, with a separate seeded order per epoch, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    WORD_PATTERN,
    quote_column_names,
    deduplicate_by_id,
    read_table,
    materialize_decisions,
    select_texts,
)
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import materialize

LEAF_KEYS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``domains`` maps each domain to its sources. The domain of unlisted sources, and any missing language
    or source, defaults to ``unknown``. ``weights`` gives each name's weight relative to its siblings at the
    ``domain``, ``lang`` and ``source`` levels. Unlisted names get ``default_weight``; a weight of 0 excludes a name.
    ``budget`` is the target size as a multiple of the corpus token count, subject to ``max_epochs``.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(LEAF_KEYS):
            raise ValueError(f"weights are given by level, one of {LEAF_KEYS}")
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min([self.default_weight, self.budget, *explicit_weights]) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and the budget cannot be negative, and at least one epoch is needed"
            )


STANDARD_RECIPE = Recipe(
    domains={
        "web": [f"src{i}" for i in range(10)],
        "books": [f"src{i}" for i in range(10, 16)],
        "science": [f"src{i}" for i in range(16, 20)],
    },
    weights={
        "domain": {"web": 9, "books": 6, "science": 5},
        "lang": {"en": 8, "de": 4, "fr": 4, "es": 4},
    },
)


def _map_values(column: str, mapping: Mapping[str, object], default: object) -> Column:
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return (
        F.coalesce(F.try_element_at(F.create_map(*entries), column), F.lit(default))
        if entries
        else F.lit(default)
    )


def count_document_tokens(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each ``doc_id`` with its leaf keys and ``n_tokens``: the word count plus an end-of-document token."""
    source_to_domain = {
        source: domain
        for domain, sources in recipe.domains.items()
        for source in sources
    }
    n_tokens = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint") + 1
    token_counts = (
        select_texts(docs, "lang", "source")
        .fillna(UNKNOWN)
        .withColumn("n_tokens", n_tokens)
    )
    deduplicated = token_counts.groupBy("doc_id").agg(
        F.max(F.struct("n_tokens", "lang", "source")).alias("longest")
    )
    return deduplicated.select("doc_id", "longest.*").withColumn(
        "domain", _map_values("source", source_to_domain, UNKNOWN)
    )


def _allocate_parent_budget(
    nodes: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Split each ``parent_budget`` by ``weight``, capping each node at its ``capacity``.

    Uses water-filling: ordered by capacity per unit of weight, the first nodes are saturated and the
    others share the remainder. The resulting rate per unit of weight is the maximum over all split points.
    """
    parent_window = Window.partitionBy(*parent_keys)
    saturation_order = parent_window.orderBy(F.col("capacity") / F.col("weight"), level)
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        F.col("parent_budget")
        - F.sum("capacity").over(running_window)
        + F.col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(parent_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    with_rate = nodes.withColumn("rate", remaining_budget / remaining_weight)
    with_saturation = with_rate.withColumn(
        "dry", F.col("capacity") <= F.max("rate").over(parent_window) * F.col("weight")
    )

    # Round the running total rather than each allocation, so no tokens are lost to rounding.
    unsaturated_budget = F.col("parent_budget") - F.sum(
        F.expr("IF(dry, capacity, 0)")
    ).over(parent_window)
    with_running_weight = with_saturation.withColumn(
        "weight_so_far", F.sum(F.expr("IF(dry, 0, weight)")).over(running_window)
    )
    running_share = F.try_divide(
        "weight_so_far", F.max("weight_so_far").over(parent_window)
    )
    with_running_budget = with_running_weight.withColumn(
        "dealt", F.round(unsaturated_budget * running_share).cast("bigint")
    )
    allocation = F.when(
        ~F.col("dry"), F.col("dealt") - F.lag("dealt", 1, 0).over(saturation_order)
    )
    return with_running_budget.select(
        *parent_keys, level, F.least(allocation, F.col("capacity")).alias("budget")
    )


def allocate_leaf_budgets(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the ``documents`` and ``tokens`` counts and the token ``budget`` for each leaf with a positive weight."""
    level_weights = {
        level: _map_values(
            level, recipe.weights.get(level, {}), recipe.default_weight
        ).cast("double")
        for level in LEAF_KEYS
    }
    leaf_counts = materialize(
        token_counts.groupBy(*LEAF_KEYS).agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    total_budget = round(
        recipe.budget * (leaf_counts.agg(F.sum("tokens")).first()[0] or 0)
    )
    leaves = leaf_counts.filter(F.least(*level_weights.values()) > 0)

    budgets = None
    for depth, level in enumerate(LEAF_KEYS):
        parent_keys = LEAF_KEYS[:depth]
        nodes = leaves.groupBy(*parent_keys, level).agg(
            (F.sum("tokens") * recipe.max_epochs).alias("capacity")
        )
        nodes = (
            nodes.join(budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", F.lit(total_budget))
        )
        nodes = nodes.withColumnRenamed("budget", "parent_budget").withColumn(
            "weight", level_weights[level]
        )
        budgets = _allocate_parent_budget(nodes, parent_keys, level)
    return leaves.join(budgets, LEAF_KEYS)


def _sum_preceding_tokens(window: WindowSpec) -> Column:
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("n_tokens")


def _with_remaining_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``room``: the budget remaining before each document in its leaf's final, partial epoch.

    The epoch's n documents are range-bucketed by sort key into about sqrt(n) buckets. Bucket totals locate
    the one where the budget runs out, and only that bucket is sorted, regardless of leaf size.
    """
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.expr("budget DIV tokens"), "doc_id"), 24
    )
    bucketed = docs.withColumn("draw", sort_key).withColumn(
        "slot", F.expr("shiftright(draw * ceil(sqrt(documents)), 40)")
    )
    buckets = bucketed.groupBy(*LEAF_KEYS, "slot").agg(
        F.expr("sum(n_tokens) AS n_tokens"), F.expr("max(budget % tokens) AS due")
    )
    remaining_budget = F.col("due") - _sum_preceding_tokens(
        Window.partitionBy(*LEAF_KEYS).orderBy("slot")
    )
    buckets = buckets.select(
        *LEAF_KEYS,
        "slot",
        remaining_budget.alias("room"),
        F.col("n_tokens").alias("slot_tokens"),
    )

    joined = lookup_join(bucketed, materialize(buckets), [*LEAF_KEYS, "slot"], "inner")
    in_cutoff_bucket = F.expr("room > 0 AND room < slot_tokens")
    sampling_order = Window.partitionBy(*LEAF_KEYS).orderBy("draw", "doc_id")
    cutoff_docs = joined.filter(in_cutoff_bucket).withColumn(
        "room", F.col("room") - _sum_preceding_tokens(sampling_order)
    )
    return joined.filter(~in_cutoff_bucket).union(cutoff_docs)


def mix_sources(docs: DataFrame, recipe: Recipe = STANDARD_RECIPE) -> DataFrame:
    """Return one row per document and zero-based ``epoch`` in which it is sampled.

    ``used_tokens`` equals ``n_tokens``, except that the document that exhausts a leaf's budget is truncated
    so the total matches the budget exactly. Sampling depends only on the rows and the seed, with ties
    broken by ``doc_id``. A null or empty text counts as one token. For duplicate ``doc_id`` values, the
    row with the most tokens is used.
    """
    token_counts = materialize(count_document_tokens(docs, recipe))
    with_budget = lookup_join(
        token_counts,
        materialize(allocate_leaf_budgets(token_counts, recipe)),
        LEAF_KEYS,
        "inner",
    )
    epoch_counts = _with_remaining_budget(with_budget, recipe.seed).withColumn(
        "uses", F.expr("int(budget DIV tokens) + int(room > 0)")
    )
    doc_epochs = epoch_counts.filter("uses > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, uses - 1)"))
    )
    used_tokens = (
        "IF(epoch < budget DIV tokens, n_tokens, least(n_tokens, room)) AS used_tokens"
    )
    return doc_epochs.selectExpr("doc_id", "epoch", *LEAF_KEYS, "n_tokens", used_tokens)


def select_mixture_documents(
    docs: DataFrame, recipe: Recipe = STANDARD_RECIPE
) -> DataFrame:
    """Return the rows of ``docs``, untruncated, once for each epoch in which they are sampled.

    Rows are first deduplicated by ``doc_id``, keeping the longest text.
    """
    unique_docs = deduplicate_by_id(docs)
    sampled_ids = materialize_decisions(
        docs.sparkSession, lambda: mix_sources(unique_docs, recipe).select("doc_id")
    )
    return lookup_join(unique_docs, sampled_ids, "doc_id", "inner").select(
        quote_column_names(docs)
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample and repeat documents so that domains, languages and sources reach their target weights."""
    return mix_sources(read_table(spark, source_dir, "documents"))
