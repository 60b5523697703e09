"""Vectorized byte-pair encoding (BPE) merges. The lowest-ranked pair is merged first, with ties broken leftmost."""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimforge.llm.batches import flatten_binary, build_list_array, sizes_to_offsets

NO_TOKEN = np.iinfo(np.int32).max
MAX_VECTORIZED_BYTES = 64
CACHED_PIECES = 1 << 16


class PairMerger:
    """Encodes pieces as token ids and caches recently seen pieces. ``tokens`` must be ordered by rank."""

    def __init__(self, tokens: pa.Array) -> None:
        self.tokens = tokens
        self.ranks = {
            token: rank for rank, token in enumerate(tokens.to_pylist()) if token
        }
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (self.ranks[token[:split]] << 32 | self.ranks[token[split:]], rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        )
        self.pair_keys, self.pair_ids = np.array(
            [*pairs, (np.iinfo(np.int64).max, NO_TOKEN)]
        ).T.copy()
        # A piece that is already a token encodes as that token, so vocabulary entries are never evicted.
        self.cached_pieces = tokens
        self.cached_ids = build_list_array(
            np.arange(len(tokens), dtype=np.int32), np.arange(len(tokens) + 1)
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. Only distinct, uncached pieces are merged."""
        cache_size = len(self.cached_pieces)
        encoded = pc.dictionary_encode(pa.concat_arrays([self.cached_pieces, pieces]))
        piece_indices = encoded.indices[cache_size:]
        ids = pa.concat_arrays(
            [self.cached_ids, self._merge(encoded.dictionary[cache_size:])]
        )

        use_counts = np.bincount(piece_indices.to_numpy(), minlength=len(ids))[
            len(self.tokens) :
        ]
        most_used = np.argsort(-use_counts, kind="stable")[:CACHED_PIECES] + len(
            self.tokens
        )
        cache_indices = np.concatenate([np.arange(len(self.tokens)), most_used])
        self.cached_pieces, self.cached_ids = encoded.dictionary.take(
            cache_indices
        ), ids.take(cache_indices)
        return ids.take(piece_indices)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges to a batch of pieces.

        Pieces with the same number of parts form a matrix. Each step merges one pair per unfinished row and moves
        that row into the next narrower matrix.
        """
        data, offsets = flatten_binary(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), NO_TOKEN, np.int32)
        id_counts = np.zeros(len(pieces), np.int64)
        for row in np.flatnonzero(lengths > MAX_VECTORIZED_BYTES):
            merged = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)], id_counts[row] = merged, len(
                merged
            )

        max_width = lengths[lengths <= MAX_VECTORIZED_BYTES].max(initial=0)
        rows = np.empty(0, int)
        parts = np.empty((0, max_width), np.int32)
        pairs = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            single_bytes = self.byte_ids[
                data[starts[new_rows, None] + np.arange(width)]
            ]
            byte_pairs = np.full_like(single_bytes, NO_TOKEN)
            byte_pairs[:, :-1] = self._joined(single_bytes[:, :-1], single_bytes[:, 1:])
            rows, parts, pairs = map(
                np.concatenate,
                ((rows, new_rows), (parts, single_bytes), (pairs, byte_pairs)),
            )

            done = pairs.min(axis=1) == NO_TOKEN
            ids[starts[rows[done], None] + np.arange(width)], id_counts[rows[done]] = (
                parts[done],
                width,
            )
            rows = rows[~done]
            parts, pairs = self._merge_lowest(parts[~done], pairs[~done])
        return build_list_array(ids[ids != NO_TOKEN], sizes_to_offsets(id_counts))

    def _merge_lowest(
        self, parts: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row. ``pairs`` holds the token each part forms with the next."""
        (height, width), merge_pos = parts.shape, pairs.argmin(axis=1)
        row = np.arange(height)
        parts[row, merge_pos], pairs[row, merge_pos] = pairs[row, merge_pos], NO_TOKEN
        remaining = np.arange(width) != merge_pos[:, None] + 1
        parts, pairs = (
            matrix[remaining].reshape(height, width - 1) for matrix in (parts, pairs)
        )
        for left in (merge_pos - 1, merge_pos):
            in_bounds = (left >= 0) & (left < width - 2)
            changed, column = row[in_bounds], left[in_bounds]
            pairs[changed, column] = self._joined(
                parts[changed, column], parts[changed, column + 1]
            )
        return parts, pairs

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ids[indices], NO_TOKEN
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a heap, since the matrix approach is quadratic in piece length."""
        size = len(piece)
        part_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and part_end[start] < size:
                end = part_end[part_end[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := part_end[start]) and part_end[middle] == end:
                part_end[start], part_end[middle], prev_start[end] = end, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self.ranks[piece[start:end]]
            for start, end in enumerate(part_end[:size])
            if end
        ]
