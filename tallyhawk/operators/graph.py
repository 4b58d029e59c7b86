"""Graph traversals using iterative joins. Each iteration is checkpointed to keep plans small and recovery fast."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.sources.frames import union_all
from tallyhawk.sources.workspace import checkpoint, checkpoint_with_count


def traverse(
    start: DataFrame, step: Callable[[DataFrame], DataFrame], max_steps: int
) -> DataFrame:
    """Return the start rows and all rows reachable by applying ``step`` up to ``max_steps`` times."""
    levels = [start]
    for _ in range(max_steps):
        frontier, frontier_size = checkpoint_with_count(step(levels[-1]))
        if not frontier_size:
            break
        levels.append(frontier)
    return union_all(levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node in the undirected edge list ``(node, neighbour)``.

    Nodes with only self-loops are omitted. Each component is labelled with an arbitrary member node.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each node is merged into the node
    with the lowest hash within two hops until no edges remain. The graph shrinks by a large factor per
    iteration, even on long chains, and a high-degree node costs only a partial aggregate.
    """
    contractions = []
    edges, edge_count = _normalise_edges(edges)
    while edge_count:
        node_mapping = _merge_neighbourhoods(edges, seed=len(contractions))
        contractions.append(node_mapping)
        partially_mapped = edges.join(node_mapping, "node").selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
        contracted_edges = partially_mapped.join(node_mapping, "node").selectExpr(
            "component AS node", "neighbour"
        )
        edges, edge_count = _normalise_edges(contracted_edges)
    if not contractions:
        return edges.withColumnRenamed("neighbour", "component")
    labels = contractions.pop()
    for node_mapping in reversed(contractions):
        label_lookup = prepare_lookup(
            labels.selectExpr("node AS component", "component AS _final")
        )
        joined = node_mapping.join(label_lookup, "component", "left")
        labels = joined.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def _normalise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, add reverse edges and deduplicate. Return the checkpointed edges and their count."""
    bidirectional_expr = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return checkpoint_with_count(
        edges.filter("node <> neighbour").selectExpr(bidirectional_expr).distinct()
    )


def _merge_neighbourhoods(edges: DataFrame, seed: int) -> DataFrame:
    node_priority, neighbour_priority = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("priority"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("node", "neighbour")
    )
    one_hop_min = edges.groupBy("node").agg(
        F.min(F.least(node_priority, neighbour_priority)).alias("best")
    )
    candidates = edges.join(
        prepare_lookup(one_hop_min.selectExpr("node AS neighbour", "best.*")),
        "neighbour",
    )
    return checkpoint(
        candidates.groupBy("node").agg(
            F.min(F.struct("priority", "id"))["id"].alias("component")
        )
    )
