"""In-memory connected components over a bounded set of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

EDGE_BATCH_SIZE = 250_000


def find_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``node_count`` - 1 with the smallest node ID in its connected component.

    Each iteration hooks every root onto its smallest neighbouring root, then flattens the trees by pointer jumping.
    """
    labels = np.arange(node_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        crosses_components = src != dst
        src = src[crosses_components]
        dst = dst[crosses_components]
    return labels


def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label nodes with their component's lowest-ranked node, per chunk of about ``EDGE_BATCH_SIZE`` edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= EDGE_BATCH_SIZE:
            yield _label_components(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _label_components(pa.concat_batches(buffer))


def _label_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks, kind="stable")
    # Dictionary encoding assigns indices in order of first appearance, which here is rank order.
    nodes = (
        pa.concat_arrays([edges["a"], edges["b"]]).take(rank_order).dictionary_encode()
    )
    node_indices = np.empty_like(rank_order)
    node_ranks = np.empty(len(nodes.dictionary), np.int64)
    node_indices[rank_order] = nodes.indices
    node_ranks[node_indices] = ranks
    labels = find_connected_components(len(node_ranks), *node_indices.reshape(2, -1))
    return pa.record_batch(
        {
            "node": nodes.dictionary,
            "rank": node_ranks[labels],
            "label": nodes.dictionary.take(labels),
        }
    )
