"""Shingle sets (hashed word n-grams) and their MinHash sketches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimforge.llm.batches import build_list_array, sizes_to_offsets, find_run_starts

SKETCH_TOKENS = 128
TOKENS_PER_BATCH = 2_048
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SIGNATURE = pa.struct(
    {"digest": pa.binary(), "sketch": pa.binary(), "bits": pa.int64()}
)


def shingle_sets(texts: pa.Array, ngram_size: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    Words are split on whitespace. A text with fewer than ``ngram_size`` words yields one shingle, or none if it
    has no words.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_ids = encoded.indices.to_numpy()
    is_word = (vocabulary != b"")[word_ids]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids[is_word]]
    shingles = _shingle_hashes(word_hashes, ngram_size)

    sets = []
    for start, stop in pairwise(
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()].tolist()
    ):
        word_count = stop - start
        sorted_hashes = np.sort(
            shingles[start : stop - ngram_size + 1]
            if word_count >= ngram_size
            else _shingle_hashes(word_hashes[start:stop], word_count)
        )
        sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return build_list_array(
        np.concatenate(sets),
        sizes_to_offsets(np.array([len(hashes) for hashes in sets])),
    )


def _shingle_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``ngram_size`` word hashes."""
    combined = word_hashes
    for offset in range(1, ngram_size):
        combined = (combined[:-1] ^ combined[:-1] >> 29) * MULTIPLIER + word_hashes[
            offset:
        ]
    return combined


def signatures(sets: pa.ListArray, seed: int) -> pa.StructArray:
    """Compute each non-empty set's ``digest``, MinHash ``sketch`` and ``bits`` (the low bit of 64 sketch values).

    The sketch stores two bytes of the minimum token under each of ``SKETCH_TOKENS`` random permutations. The
    probability that two sketches match at a given position equals the Jaccard similarity of their sets.
    """
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, (SKETCH_TOKENS, 1), np.uint32)
        | 1
    )
    tokens, rows = sets.flatten().to_numpy(), []
    for start, stop in pairwise(sets.offsets.to_pylist()):
        if start == stop:
            rows.append((None, None, None))
            continue
        sketch = _first_tokens(tokens[start:stop], multipliers).astype("<u2")
        bits = int.from_bytes(np.packbits(sketch[:64] & 1).tobytes(), signed=True)
        rows.append(
            (xxhash.xxh3_128_digest(tokens[start:stop]), sketch.tobytes(), bits)
        )
    return pa.array(rows, SIGNATURE)


def _first_tokens(tokens: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    min_tokens = tokens[:0]
    for start in range(0, len(tokens), TOKENS_PER_BATCH):
        candidates = np.concatenate(
            [min_tokens, tokens[start : start + TOKENS_PER_BATCH]]
        )
        min_tokens = candidates[
            (multipliers * (candidates >> 32).astype(np.uint32)).argmin(axis=1)
        ]
    return min_tokens
