"""Pairwise comparison within a tile: a small bucket against itself, or one block of a large bucket against another."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from claimforge.llm.batches import rebatch_by_key
from claimforge.tasks.graphs import find_connected_components

MATRIX_CELLS = 1 << 22
TILES_PER_BATCH = 256

# Takes a tile column and the left and right row indices, and returns a boolean matrix of matching pairs.
PairPredicate = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def screen_tiles(
    batches: Iterable[pa.RecordBatch], is_similar: PairPredicate
) -> Iterator[pa.RecordBatch]:
    """Keep rows that belong to a candidate pair with similar sketches, and drop the ``sketch`` column."""
    for tiles in batched(_filter_by_sketch(batches, is_similar), TILES_PER_BATCH):
        yield pa.concat_batches(tiles)


def _filter_by_sketch(
    batches: Iterable[pa.RecordBatch], is_similar: PairPredicate
) -> Iterator[pa.RecordBatch]:
    for tile, left, right, matches in _evaluate_tiles(batches, "sketch", is_similar):
        yield tile.drop_columns("sketch").take(
            np.union1d(left[matches.any(axis=1)], right[matches.any(axis=0)])
        )


def link_tiles(
    batches: Iterable[pa.RecordBatch], is_match: PairPredicate
) -> Iterator[pa.RecordBatch]:
    """Yield each matched node with its component's representative (``peer``) and matched copy count (``links``).

    Both are computed per tile. Emitting one row per node instead of one per pair preserves the same connectivity.
    """
    for tiles in batched(_link_matching_pairs(batches, is_match), TILES_PER_BATCH):
        yield pa.record_batch(
            list(np.concatenate(tiles, axis=1)), ["node", "peer", "links"]
        )


def _link_matching_pairs(
    batches: Iterable[pa.RecordBatch], is_match: PairPredicate
) -> Iterator[np.ndarray]:
    for tile, left, right, matches in _evaluate_tiles(batches, "content", is_match):
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += matches @ copy_counts[right]
        link_counts[right] += copy_counts[left] @ matches
        match_rows, match_columns = np.nonzero(matches)
        peers = nodes[
            find_connected_components(len(tile), left[match_rows], right[match_columns])
        ]
        yield np.stack([nodes, peers, link_counts])[:, link_counts > 0]


def _evaluate_tiles(
    batches: Iterable[pa.RecordBatch], column: str, predicate: PairPredicate
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield tiles where a candidate pair (no shared ``clique`` or ``earlier`` bucket) satisfies ``predicate``."""
    for tile in rebatch_by_key(batches, "tile"):
        side = tile["side"].to_numpy()
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        is_candidate = (left[:, None] < right) | (side[right] > 0)
        if "clique" in tile.column_names and tile["clique"].null_count < len(tile):
            clique = tile["clique"].fill_null(-1).to_numpy()
            is_candidate &= (clique[left, None] != clique[right]) | (clique[right] < 0)
        if "earlier" in tile.column_names:
            is_candidate &= intersection_sizes(tile["earlier"], left, right) == 0
        if (
            is_candidate.any()
            and (matches := is_candidate & predicate(tile[column], left, right)).any()
        ):
            yield tile, left, right, matches


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices.

    Elements that occur in only one set are skipped, so the result for a set paired with itself is not meaningful.
    """
    element_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    shared_mask = is_shared[element_ids]
    rows = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))[
        shared_mask
    ]
    columns = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]

    sizes = np.zeros((len(left), len(right)), np.int64)
    column_count = int(is_shared.sum())
    chunk_width = MATRIX_CELLS // len(sets)
    for start in range(0, column_count, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
