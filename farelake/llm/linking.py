"""Build edges that connect similar members of each group without enumerating all pairs.

Each member is first compared with its group's most central member, the *hub*. Members similar to the
hub are *attached* to it directly, so a group of near-duplicates of any size is resolved in one step.
Only the unmatched (*loose*) members still need to be compared with all others. These comparisons run
in tiles of two bounded-size blocks, and each tile emits only a spanning forest of its matches. This
preserves the connected components without requiring any task to load a whole group.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import materialize

BLOCK_ROWS = 1024
BLOCK_BYTES = 4 * 1024 * 1024


class SimilarityPredicate(Protocol):
    """A symmetric similarity predicate on the binary ``features`` of two members."""

    def paired(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each element of ``left`` is similar to the corresponding element of ``right``."""

    def among(
        self, features: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean similarity matrix with a row per index in ``left`` and a column per index in ``right``."""


def _find_tile_edges(tile: pa.Table, predicate: SimilarityPredicate) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    adjacency = predicate.among(tile["features"].combine_chunks(), left, right) & (
        left[:, None] != right
    )
    component_ids = doc_ids.copy()
    for row in np.flatnonzero(adjacency.any(axis=1)):
        ids_to_merge = np.append(
            component_ids[right[adjacency[row]]], component_ids[left[row]]
        )
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        {
            "source": doc_ids[component_ids != doc_ids],
            "target": component_ids[component_ids != doc_ids],
        }
    )


def find_spanning_edges(
    members_df: DataFrame, predicate: SimilarityPredicate, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all similar pairs within groups.

    ``members_df`` must have ``group``, ``doc_id``, ``features`` and ``centrality`` columns, and is read twice.
    Centrality is only used to select the hub, so it affects performance but not connectivity.
    """

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(predicate.paired(left, right), pa.bool_())

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, predicate)

    hubs_df = members_df.groupBy("group").agg(
        F.max(F.struct("centrality", "doc_id", "features")).alias("hub")
    )
    hub_pairs_df = lookup_join(
        members_df, materialize(hubs_df), "group", "inner"
    ).filter("doc_id <> hub.doc_id")
    matches_hub = is_similar("features", "hub.features").alias("attached")
    non_hubs_df = materialize(
        hub_pairs_df.select(
            "group",
            "doc_id",
            "features",
            F.col("hub.doc_id").alias("hub_id"),
            matches_hub,
        )
    )

    block_fraction_expr = (
        f"greatest(1D / {block_rows}, length(features) / {BLOCK_BYTES})"
    )
    unresolved_groups_df = non_hubs_df.groupBy("group").agg(
        F.expr(f"ceil(sum(IF(attached, 0, {block_fraction_expr}))) AS loose_blocks"),
        F.expr(f"ceil(sum(IF(attached, {block_fraction_expr}, 0))) AS attached_blocks"),
        F.count("*").alias("others"),
    )
    unresolved_groups_df = materialize(
        unresolved_groups_df.filter("loose_blocks > 0 AND others > 1")
    )
    # Loose blocks are numbered first and paired with every block. Attached blocks are paired only with loose ones.
    block_expr = "IF(attached, loose_blocks, 0) + pmod(xxhash64(doc_id), IF(attached, attached_blocks, loose_blocks))"
    partners_expr = "sequence(0, loose_blocks + IF(attached, 0, attached_blocks) - 1)"
    replicated_df = lookup_join(
        non_hubs_df, unresolved_groups_df, "group", "inner"
    ).selectExpr(
        "group",
        "doc_id",
        "features",
        f"{block_expr} AS block",
        f"explode({partners_expr}) AS partner",
    )
    tiles_df = replicated_df.selectExpr(
        "*", "least(block, partner) AS left", "greatest(block, partner) AS right"
    )
    tile_edges_df = tiles_df.groupBy("group", "left", "right").applyInArrow(
        link_tile, "source bigint, target bigint"
    )
    return (
        non_hubs_df.filter("attached")
        .selectExpr("doc_id AS source", "hub_id AS target")
        .union(tile_edges_df)
        .distinct()
    )
