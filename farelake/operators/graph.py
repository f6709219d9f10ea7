"""PageRank, connected components and shortest paths over edges with ``source``, ``target`` and ``weight``.

Each algorithm iterates joins and aggregations until convergence. Iterations are materialized to shared
storage, so losing an executor costs at most one iteration. Edges are read more than once, so materialize
them first if they are expensive to compute. Node ids and ``by`` columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.lookup import prepare_lookup, lookup_join
from farelake.operators.shape import union_all
from farelake.storage.scratch import materialize

WALK_STEPS_PER_ROUND = 12


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, by: list[str], damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities (``chance``) from each state to the ``next``.

    Teleportation goes through one virtual node per graph, flagged ``aloft``. This needs two transitions
    per node instead of one per node pair, and preserves the relative scores of the real nodes.
    """
    teleport_state = "struct(true AS aloft, 0L AS node)"
    node_state, target_state = (
        f"struct(false AS aloft, bigint({name}) AS node)" for name in ("node", "target")
    )
    node_counts = nodes.groupBy(*by).count()
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, [*by, "node"]
    )
    transition_specs = [
        (out_edges, node_state, target_state, f"{damping}D * weight / out_weight"),
        (nodes, node_state, teleport_state, f"IF(out_weight > 0, 1 - {damping}D, 1)"),
        (
            lookup_join(nodes, node_counts, by),
            teleport_state,
            node_state,
            f"{damping}D / count",
        ),
        (node_counts, teleport_state, teleport_state, f"1 - {damping}D"),
    ]
    return union_all(
        [
            df.selectExpr(
                *by,
                f"{from_state} AS place",
                f"{to_state} AS next",
                f"{probability} AS chance",
            )
            for df, from_state, to_state, probability in transition_specs
        ]
    ).select(*by, "place.*", "next", "chance")


def page_rank(
    edges: DataFrame, by: Sequence[str], damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``out_weight`` and PageRank ``score`` of each ``node``, with one graph per ``by`` group.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node, it
    teleports to a random node. A graph has converged, and is no longer iterated, once the L1 change in
    its scores over one iteration is at most ``tolerance``.
    """
    by = list(by)
    state_keys = [*by, "aloft", "node"]
    endpoints = edges.selectExpr(
        *by, "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    nodes = materialize(
        endpoints.groupBy(*by, "node").agg(F.sum("weight").alias("out_weight"))
    )
    transitions = prepare_lookup(
        materialize(_build_transitions(edges, nodes, by, damping))
    )
    active = nodes.selectExpr(
        *by, "true AS aloft", "0L AS node", "1D AS share"
    ).distinct()
    converged = []
    while not converged or not active.isEmpty():
        previous = active.withColumnRenamed("share", "before")
        for _ in range(WALK_STEPS_PER_ROUND):
            contributions = active.join(transitions, state_keys).selectExpr(
                *by, "next.*", "share * chance AS share"
            )
            active = contributions.groupBy(*state_keys).agg(
                F.sum("share").alias("share")
            )
        updated = materialize(active.join(previous, state_keys, "left"))
        convergence_flags = updated.groupBy(*by).agg(
            F.expr(f"sum(abs(share - nvl(before, 0))) > {tolerance}D AS moving")
        )
        updated = materialize(lookup_join(updated, convergence_flags, by))
        converged.append(updated.filter("NOT moving AND NOT aloft"))
        # The slowest error terms decay only by the damping factor per step. Cancel them on every other
        # iteration with power extrapolation (Haveliwala et al., 2003).
        decay = damping ** WALK_STEPS_PER_ROUND if len(converged) % 2 else 0.0
        extrapolated_share = (
            f"(share - {decay}D * nvl(before, 0)) / (1 - {decay}D) AS share"
        )
        active = updated.filter("moving").selectExpr(*state_keys, extrapolated_share)
    shares = union_all(converged)
    scored = lookup_join(
        shares.join(nodes, [*by, "node"]),
        shares.groupBy(*by).agg(F.sum("share").alias("total")),
        by,
    )
    return scored.selectExpr(*by, "node", "out_weight", "share / total AS score")


def _follow_pointers(
    df: DataFrame, column: str, pointers: DataFrame, by: list[str]
) -> DataFrame:
    """Replace each node in ``column`` with its parent in ``pointers``, if it has one."""
    parents = pointers.selectExpr(*by, f"node AS {column}", "component AS ahead")
    return (
        lookup_join(df, parents, [*by, column])
        .withColumn(column, F.coalesce("ahead", column))
        .drop("ahead")
    )


def _find_roots(edges: DataFrame, by: list[str]) -> DataFrame:
    """Point each node at the smallest id among itself and its neighbours, then find the roots by pointer jumping."""
    endpoints = edges.selectExpr(
        *by,
        "explode(array(source, target)) AS node",
        "least(source, target) AS component",
    )
    pointers = materialize(
        endpoints.groupBy(*by, "node").agg(F.min("component").alias("component"))
    )
    while True:
        jumped = _follow_pointers(pointers, "component", pointers, by).withColumn(
            "before", F.col("component")
        )
        jumped = materialize(_follow_pointers(jumped, "component", pointers, by))
        pointers = jumped.select(*by, "node", "component")
        if jumped.filter("component <> before").isEmpty():
            return pointers


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``, with one graph per ``by`` group.

    Each iteration contracts pointer trees into their roots, so even long chains converge quickly.
    """
    by, labels = list(by), None
    remaining_edges = edges.select(*by, "source", "target")
    while labels is None or not remaining_edges.isEmpty():
        roots = _find_roots(remaining_edges, by)
        labels = (
            roots
            if labels is None
            else materialize(_follow_pointers(labels, "component", roots, by))
        )
        contracted = _follow_pointers(
            _follow_pointers(remaining_edges, "source", roots, by), "target", roots, by
        )
        remaining_edges = materialize(contracted.filter("source <> target").distinct())
    return labels.select(*by, "node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``length`` from each ``source`` to every other reachable ``target``, with its fewest ``hops``.

    Weights must be positive integers. Each iteration doubles the hop limit by extending the shortest
    paths that are exactly at the current limit with every known shortest path.
    """
    # Pack length and hops into one integer so min() needs no sort. The base exceeds any joined path's hop count.
    base = 2 * edges.count() + 1

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return materialize(
            paths.filter("source <> target")
            .groupBy("source", "target")
            .agg(F.min("cost").alias("cost"))
        )

    paths, hops = (
        keep_shortest(
            edges.selectExpr("source", "target", f"weight * {base}L + 1 AS cost")
        ),
        1,
    )
    while not (prefixes := paths.filter(f"cost % {base} = {hops}")).isEmpty():
        suffixes = paths.selectExpr("source AS target", "target AS end", "cost AS rest")
        # Repartition first to spread the join's fan-out across tasks.
        repartitioned = prefixes.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        joined = lookup_join(repartitioned, suffixes, "target", "inner")
        paths, hops = (
            keep_shortest(
                paths.union(joined.selectExpr("source", "end", "cost + rest"))
            ),
            2 * hops,
        )
    return paths.selectExpr(
        "source", "target", f"cost DIV {base} AS length", f"int(cost % {base}) AS hops"
    )
