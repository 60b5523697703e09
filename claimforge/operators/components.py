"""Connected components of an undirected graph, computed by iterative contraction.

Each iteration labels every node with the lowest-ranked node known to be reachable from it, merges nodes with
the same label and drops self-loops. Ranks are hashes reseeded on each iteration, so even a long chain shrinks
by a constant factor each time (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Traversing all edges within a task, rather than a single hop, keeps the iteration count low.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.operators.joins import join_lookup
from claimforge.tasks.graphs import EDGE_BATCH_SIZE, label_batches
from claimforge.workspace import materialize, materialize_with_count


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges ``(a, b)`` (non-null strings or numbers).

    Two nodes share a component if and only if a path connects them. The component ID is one of its nodes.
    As the graph shrinks, partitions are coalesced to a target size of ``edges_per_task``.
    """
    edges, edge_count = materialize_with_count(edges)
    components = None
    for seed in count():
        coalesced = edges.coalesce(edge_count // edges_per_task + 1)
        labels, label_count = materialize_with_count(_compute_labels(coalesced, seed))
        if components is None:
            components = labels.selectExpr("node", "label AS component")
        else:
            components = materialize(
                _relabel(components, "component", labels, label_count)
            )
        contracted = _relabel(
            _relabel(coalesced, "a", labels, label_count), "b", labels, label_count
        )
        edges, edge_count = materialize_with_count(
            to_undirected_edges(contracted, "a", "b")
        )
        if edge_count == 0:
            return components


def to_undirected_edges(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Normalize pairs to distinct edges ``(a, b)`` with ``a < b``, dropping self-loops."""
    endpoints = f"{src_column}, {dst_column}"
    edges = pairs.selectExpr(f"least({endpoints}) AS a", f"greatest({endpoints}) AS b")
    return edges.filter("a <> b").distinct()


def _compute_labels(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        *alias_expressions(
            a_rank=f"xxhash64({seed}, a)", b_rank=f"xxhash64({seed}, b)"
        ),
    )
    local_labels = ranked.mapInArrow(
        label_batches, f"node {node_type}, rank BIGINT, label {node_type}"
    )
    return local_labels.groupBy("node").agg(
        *alias_expressions(label="min(struct(rank, label)).label")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, label_count: int
) -> DataFrame:
    labelled = join_lookup(
        df, labels.toDF(column, "label"), [column], lookup_size=label_count
    )
    return labelled.withColumn(column, F.coalesce("label", column)).select(df.columns)
