"""Graph operators: pointer chain resolution and connected components.

Both take a logarithmic number of iterations. Each iteration is materialized to shared storage. Many nodes may link to
the same node, so joins are salted unless the other side is small enough to broadcast. Intermediate tables are cleaned
up and only the result table is retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.counting import union_all
from snapdiff.operators.skew import can_broadcast, lookup_join
from snapdiff.sources.scratch import ScratchSpace, materialize

# Broadcast joins are cheaper than materializing an iteration, so run several per iteration.
BROADCAST_JUMPS_PER_PASS = 3


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain, returning ``[node, target, hops]``.

    ``pointers`` has columns ``[node, target]`` and one row per node. A chain ends at a value that has no pointer or
    points to itself. If it runs into a cycle instead, ``target`` and ``hops`` are null.

    Uses pointer jumping: in each iteration an unresolved node adopts its target's pointer, at least doubling the
    distance covered. If an iteration resolves no nodes, no chain is that long, so all remaining nodes lead to cycles.
    """
    with ScratchSpace() as scratch:
        return materialize(_resolve_chains(pointers, scratch))


def _resolve_chains(pointers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    is_self_loop = F.col("node") == F.col("target")
    is_done = F.col("done")
    current_df, n_nodes = scratch.store_with_count(
        pointers.select(
            "node",
            "target",
            (~is_self_loop).cast("long").alias("hops"),
            is_self_loop.alias("done"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    n_unresolved, prev_n_unresolved = n_nodes, None
    while n_unresolved not in (0, prev_n_unresolved):
        next_hop_df = union_all([*resolved_dfs, current_df]).toDF(
            "target", "next_target", "next_hops", "next_done"
        )
        resolved_dfs.append(current_df.filter(is_done))
        unresolved_df = current_df.filter(~is_done)
        for _ in range(BROADCAST_JUMPS_PER_PASS if can_broadcast(n_nodes) else 1):
            unresolved_df = lookup_join(
                unresolved_df, next_hop_df, ["target"], "left", n_nodes
            ).selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_done, true) AS done",
            )
        prev_n_unresolved = n_unresolved
        current_df, n_unresolved = scratch.store_with_count(
            unresolved_df, where=~is_done
        )

    return union_all([*resolved_dfs, current_df]).select(
        "node",
        F.when(is_done, F.col("target")).alias("target"),
        F.when(is_done, F.col("hops")).alias("hops"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component, returning ``[node, component]``.

    ``links`` is an edge list with two non-null columns. In each iteration every node points to its smallest neighbour,
    and the resulting trees are contracted to their roots. Every two iterations at least halve the number of nodes that
    still have an edge.
    """
    nodes = links.select(F.explode(F.array(*links.columns)).alias("node")).distinct()
    labels = initial_labels = nodes.withColumn("component", F.col("node"))
    with ScratchSpace() as scratch:
        edges, n_edges = scratch.store_with_count(_distinct_edges(links))
        while n_edges:
            stale_dfs = [edges] if labels is initial_labels else [edges, labels]
            with ScratchSpace() as chain_scratch:
                min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
                    F.min("low").alias("target")
                )
                roots = _resolve_chains(min_neighbours, chain_scratch).select(
                    "node", "target"
                )
                labels = scratch.store(_relabel(labels, "component", roots, n_edges))
                contracted = _relabel(
                    _relabel(edges, "low", roots, n_edges),
                    "high",
                    roots,
                    n_edges,
                    source=edges,
                )
                edges, n_edges = scratch.store_with_count(_distinct_edges(contracted))
            scratch.release(*stale_dfs)
        return materialize(labels) if labels is initial_labels else scratch.keep(labels)


def _distinct_edges(links: DataFrame) -> DataFrame:
    normalized = links.select(
        F.least(*links.columns).alias("low"), F.greatest(*links.columns).alias("high")
    )
    return normalized.filter("low < high").distinct()


def _relabel(
    df: DataFrame,
    column: str,
    roots: DataFrame,
    n_roots: int,
    source: DataFrame | None = None,
) -> DataFrame:
    joined = lookup_join(
        df, roots.toDF(column, "root"), [column], "left", n_roots, source
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
