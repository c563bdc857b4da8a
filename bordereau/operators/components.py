"""Connected components of a graph with 64-bit node ids, using iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame

from bordereau.operators.rows import summarize
from bordereau.sources.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` is a two-column undirected edge list. A component's id is the id of one of its nodes.

    Each iteration merges nodes into their neighbours and drops self-loops. A path shrinks to about
    a third of its length and a star of any size to one node, so the number of iterations is
    logarithmic and each processes less data than the last.
    """
    remaining_edges = _distinct_edges(edges)
    mappings = []
    for seed in count():
        if remaining_edges.isEmpty():
            break
        mapping_df = _merge_neighbours(remaining_edges, seed)
        mappings.append(mapping_df)
        joined_df = remaining_edges.join(mapping_df.toDF("a", "new_a"), "a").join(
            mapping_df.toDF("b", "new_b"), "b"
        )
        remaining_edges = _distinct_edges(joined_df.select("new_a", "new_b"))

    labels_df = mappings.pop() if mappings else remaining_edges
    for mapping_df in reversed(mappings):
        labels_df = checkpoint(_compose_mappings(mapping_df, labels_df))
    return labels_df.toDF("node", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops, returning columns ``a`` and ``b``.

    Materializing gives accurate size statistics. A checkpoint would propagate join size estimates
    across iterations, until multiplying those estimates took longer than the job itself.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    canonical_edges = non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "edges")


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``target`` in its component that nearby nodes are likely to share.

    Every node points to its neighbour with the lowest seeded hash. Following these pointers soon
    reaches a two-node cycle, and the smaller id is used as the target.
    """
    adjacency_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    first_neighbour = f"min_by(neighbour, xxhash64({seed}, neighbour))"
    pointers_df = checkpoint(summarize(adjacency_df, ["node"], one_hop=first_neighbour))
    hops_df = pointers_df.join(pointers_df.toDF("one_hop", "two_hops"), "one_hop").join(
        pointers_df.toDF("two_hops", "three_hops"), "two_hops"
    )
    return checkpoint(
        hops_df.selectExpr("node", "least(two_hops, three_hops) AS target")
    )


def _compose_mappings(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Return each node's target after applying both mappings in order."""
    joined_df = first_df.join(second_df.toDF("target", "final"), "target", "left")
    return joined_df.selectExpr("node", "coalesce(final, target) AS target")
