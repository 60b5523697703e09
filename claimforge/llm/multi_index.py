"""Multi-index hashing for a single shard of vectors (Norouzi, Punjani and Fleet, CVPR 2012).

Each binary code is split into m substrings, each with its own hash table. Two codes with a Hamming distance below
m * (r + 1) differ by at most r bits in some substring, so probing every table within r bits retrieves all such codes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimforge.llm.batches import sizes_to_offsets, expand_ranges

SUBSTRINGS = 16
SUBSTRING_BITS = 16
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
ROTATION_STEPS = 12
# One hash table lookup costs about as much as scanning this many entries.
ENTRIES_PER_LOOKUP = 32


class BinaryQuantizer(NamedTuple):
    """The corpus centroid and the learned projection for lifted vectors, which have one extra dimension."""

    centre: np.ndarray
    directions: np.ndarray

    def encode(self, lifted: np.ndarray) -> np.ndarray:
        """Pack the signs of the projected vectors into binary codes, with one row of substrings per vector."""
        return (
            np.packbits(lifted @ self.directions > 0)
            .view(np.uint16)
            .reshape(-1, SUBSTRINGS)
        )


def lift_to_sphere(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, float]:
    """Centre the vectors, append a coordinate that puts them on a sphere, and return them with the sphere's radius.

    For a query that is 0 in the extra coordinate, the largest inner product corresponds to the smallest angle.
    """
    centred = vectors - centre
    squared_norms = np.einsum("ij,ij->i", centred, centred)
    return np.column_stack(
        [centred, np.sqrt(squared_norms.max() - squared_norms)]
    ), math.sqrt(squared_norms.max())


def fit_quantizer(sample: np.ndarray, seed: int) -> BinaryQuantizer:
    """Fit a binary quantizer using iterative quantization (Gong and Lazebnik, CVPR 2011).

    Randomly initialized rotations are fitted to minimize quantization error and concatenated to fill ``CODE_BITS``.
    """
    centre = sample.mean(axis=0)
    rng = np.random.default_rng(seed)
    lifted, _ = lift_to_sphere(sample, centre)
    dimension, rotations = lifted.shape[1], []
    for bit_offset in range(0, CODE_BITS, dimension):
        rotation, _ = np.linalg.qr(
            rng.standard_normal((dimension, min(dimension, CODE_BITS - bit_offset)))
        )
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                lifted.T @ np.sign(lifted @ rotation), full_matrices=False
            )
            rotation = u @ vt
        rotations.append(rotation)
    return BinaryQuantizer(centre, np.hstack(rotations))


class BruteForceIndex:
    """Exact search index that scores every vector in a shard."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors

    def search(
        self, query: np.ndarray, k: int, excluded: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows not in ``excluded`` and their inner products, breaking ties by lowest row index."""
        return self.rerank(np.arange(len(self.vectors)), query, k, excluded)

    def rerank(
        self, rows: np.ndarray, query: np.ndarray, k: int, excluded: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run an exact :meth:`search` restricted to the given candidate rows."""
        rows = rows[(rows < excluded.start) | (rows >= excluded.stop)]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        candidates = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = candidates[np.lexsort((rows[candidates], -scores[candidates]))[:k]]
        return rows[top_k], scores[top_k]


class MultiIndex(BruteForceIndex):
    """Approximate search index over a shard's binary codes, with one hash table per substring."""

    def __init__(
        self, vectors: np.ndarray, coder: BinaryQuantizer, sigmas: float
    ) -> None:
        super().__init__(vectors)
        self.coder, self.sigmas = coder, sigmas
        lifted, self.sphere = lift_to_sphere(vectors, coder.centre)
        substrings = coder.encode(lifted)
        self.substrings = substrings.T.copy()
        self.tables = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        self.rows = (
            np.argsort(self.substrings, axis=1, kind="stable").ravel().astype(np.int32)
        )
        bucket_sizes = np.bincount(
            (self.tables | substrings).ravel(), minlength=SUBSTRINGS << SUBSTRING_BITS
        )
        self.offsets = sizes_to_offsets(bucket_sizes).astype(np.int32)
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self.flips = [
            np.flatnonzero(popcounts == count) for count in range(SUBSTRING_BITS + 1)
        ]

    def within(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield increasing Hamming radii, each with all rows within that radius that have not been yielded yet."""
        rows = np.empty(0, int)
        distances = np.empty(0, np.uint16)
        for probe_radius, (new_rows, new_distances) in enumerate(self._probe(code)):
            rows = np.append(rows, new_rows)
            distances = np.append(distances, new_distances)
            radius = SUBSTRINGS * (probe_radius + 1) - 1
            yield radius, rows.compress(
                (distances <= radius) & (distances > radius - SUBSTRINGS)
            )

    def _probe(self, code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For r = 0, 1, ..., yield the rows with minimum substring distance r and their full Hamming distances.

        Small radii use hash lookups. Large radii would mostly hit empty buckets, so they use a linear scan.
        """
        is_seen = np.zeros(len(self.vectors), bool)
        radius = 0
        while radius <= SUBSTRING_BITS and len(
            self.flips[radius]
        ) * ENTRIES_PER_LOOKUP <= len(is_seen):
            keys = ((self.tables | code)[:, None] ^ self.flips[radius]).ravel()
            starts = self.offsets.take(keys)
            was_seen = is_seen.copy()
            is_seen[
                self.rows.take(
                    expand_ranges(starts, self.offsets.take(keys + 1) - starts)
                )
            ] = True
            rows = np.flatnonzero(is_seen ^ was_seen)
            radius = radius + 1
            yield rows, np.bitwise_count(
                self.substrings.take(rows, axis=1) ^ code[:, None]
            ).sum(0, np.uint16)
        substring_distances = np.bitwise_count(self.substrings ^ code[:, None])
        min_distances = substring_distances.min(axis=0)
        distances = substring_distances.sum(0, np.uint16)
        for scan_radius in range(radius, SUBSTRING_BITS + 1):
            rows = np.flatnonzero(min_distances == scan_radius)
            yield rows, distances.take(rows)

    def search(
        self, query: np.ndarray, k: int, excluded: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows within an adaptive Hamming radius of the query's code, and their scores.

        The radius grows until it exceeds the expected distance of the k-th result by ``sigmas`` standard deviations.
        """
        rows, scores = np.empty(0, int), np.empty(0)
        shift = query @ self.coder.centre
        scale = np.linalg.norm(query) * self.sphere
        for radius, candidates in self.within(
            self.coder.encode(np.append(query, 0))[0]
        ):
            rows, scores = self.rerank(np.append(rows, candidates), query, k, excluded)
            if len(rows) == k and scale > 0:
                flip_prob = (
                    math.acos(min(max((scores[-1] - shift) / scale, -1), 1)) / math.pi
                )
                if radius >= CODE_BITS * flip_prob + self.sigmas * math.sqrt(
                    CODE_BITS * flip_prob * (1 - flip_prob)
                ):
                    break
        return rows, scores
