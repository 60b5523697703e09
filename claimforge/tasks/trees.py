"""Isolation tree training and vectorized batch scoring."""

import math
from collections import deque
from collections.abc import Sequence

import numpy as np

EULER_GAMMA = 0.5772156649


def average_path_length(size: int) -> float:
    """Return the expected path length needed to isolate one of ``size`` rows."""
    if size <= 2:
        return float(size - 1)
    return 2 * (math.log(size - 1) + EULER_GAMMA) - 2 * (size - 1) / size


def grow_tree(
    sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> list[dict]:
    """Fit an isolation tree to ``sample`` and return its nodes breadth first. Row order has no effect.

    Each node splits on a random non-constant feature at a threshold drawn uniformly from that feature's range.
    Splitting stops when a node's rows are all equal or it reaches the depth of a balanced tree.
    """
    max_depth = (len(sample) - 1).bit_length()
    nodes: list[dict] = []
    queue = deque([(sample, 0)])
    while queue:
        rows, depth = queue.popleft()
        node = {"node_id": len(nodes), "depth": depth, "size": len(rows)}
        nodes.append(node)
        if depth == max_depth or len(rows) == 1:
            continue
        mins, maxes = rows.min(axis=0), rows.max(axis=0)
        splittable_columns = np.flatnonzero(mins < maxes)
        if len(splittable_columns) == 0:
            continue
        column = splittable_columns[rng.integers(len(splittable_columns))]
        threshold = min(
            rng.uniform(mins[column], maxes[column]),
            np.nextafter(maxes[column], -np.inf),
        )
        left_id = len(nodes) + len(queue)
        node.update(
            feature=features[column],
            threshold=float(threshold),
            left_id=left_id,
            right_id=left_id + 1,
        )
        left_mask = rows[:, column] <= threshold
        queue.extend([(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)])
    return nodes


class PackedForest:
    """A forest stored as equal-depth complete binary trees, where slot ``i`` has children ``2i`` and ``2i + 1``.

    Rows always go left below a leaf, so a whole batch can traverse a tree level by level without branching.
    """

    def __init__(self, nodes: Sequence[dict], features: Sequence[str]):
        self.depth = max(node["depth"] for node in nodes)
        shape = (1 + max(node["tree_id"] for node in nodes), 2 << self.depth)
        self.columns = np.zeros(shape, np.int16)
        self.thresholds = np.full(shape, np.inf)
        self.path_lengths = np.zeros(shape)
        slots: dict[tuple[int, int], int] = {}
        for node in sorted(nodes, key=lambda node: node["depth"]):
            tree_id = node["tree_id"]
            slot = slots.get((tree_id, node["node_id"]), 1)
            if node["feature"] is None:
                leaf_slot = slot << (self.depth - node["depth"])
                self.path_lengths[tree_id, leaf_slot] = node[
                    "depth"
                ] + average_path_length(node["size"])
            else:
                self.columns[tree_id, slot] = features.index(node["feature"])
                self.thresholds[tree_id, slot] = node["threshold"]
                slots[tree_id, node["left_id"]], slots[tree_id, node["right_id"]] = (
                    2 * slot,
                    2 * slot + 1,
                )

    def mean_path_length(self, rows: np.ndarray) -> np.ndarray:
        """Return the mean path length across all trees for each row of the matrix ``rows``."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        for columns, thresholds, lengths in zip(
            self.columns.astype(np.intp), self.thresholds, self.path_lengths
        ):
            slots = np.ones(len(rows), np.intp)
            for _ in range(self.depth):
                slots += slots + (
                    flat_values[row_offsets + columns[slots]] > thresholds[slots]
                )
            total += lengths[slots]
        return total / len(self.columns)
