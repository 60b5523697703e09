"""Split texts into overlapping segments so that identical windows fall into segments with the same anchor.

A window's anchor is its minimizer, the lowest hash of its fixed-length substrings, so it depends only on the window's
bytes. Consecutive windows usually share an anchor and form one segment (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from claimforge.llm.batches import flatten_binary, find_run_starts, rebatch_by_key
from claimforge.llm.run_index import RunLengthIndex

WINDOWS_PER_BATCH = 1 << 18
SEGMENT_WINDOWS = 512
INDEX_BYTES = 1 << 19

# One odd multiplier for each doubling step of the substring hash.
MULTIPLIERS = np.random.default_rng(0).integers(0, 1 << 64, 32, np.uint64) | 1


def cut_segments(
    batches: Iterable[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split ``(key, base, data)`` chunks into segments with a ``start``, ``length``, ``anchor`` and ``digest``.

    Each window belongs to exactly one segment, and its anchor is the minimum hash of ``choices`` substrings.
    Segments that may contain two identical windows are flagged ``is_periodic``.
    """
    for batch in batches:
        segment_arrays = []
        digests = []
        periodic_flags = []
        for row, value in enumerate(batch["data"]):
            chunk = value.as_py()
            for offset in range(0, len(chunk) - window + 1, WINDOWS_PER_BATCH):
                block = chunk[offset : offset + WINDOWS_PER_BATCH + window - 1]
                anchors = _compute_minimizers(
                    np.frombuffer(block, np.uint8), window, choices
                )
                bounds = _capped_run_boundaries(anchors)
                starts = bounds[:-1]
                ends = bounds[1:] + window - 1
                segment_arrays.append(
                    (
                        np.full(len(starts), row),
                        offset + starts,
                        ends - starts,
                        anchors[starts],
                    )
                )
                for start, end in zip(starts.tolist(), ends.tolist()):
                    segment = block[start:end]
                    window_overlap = block[end - window : start + window]
                    digests.append(xxhash.xxh3_128_digest(segment))
                    periodic_flags.append(
                        segment.find(window_overlap) != segment.rfind(window_overlap)
                    )
        if segment_arrays:
            rows, *columns = map(np.concatenate, zip(*segment_arrays))
            columns = [
                batch["key"].take(rows),
                batch["base"].take(rows),
                *columns,
                digests,
                periodic_flags,
            ]
            yield pa.record_batch(
                columns,
                ["key", "base", "start", "length", "anchor", "digest", "is_periodic"],
            )


def _compute_minimizers(data: np.ndarray, window: int, choices: int) -> np.ndarray:
    multipliers = iter(MULTIPLIERS)
    hashes = _sliding_reduce(
        data.astype(np.uint64),
        window - choices + 1,
        lambda left, right: left * next(multipliers) + right,
    )
    return _sliding_reduce(
        (hashes * next(multipliers)).view(np.int64), choices, np.minimum
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by pairwise combination, at most doubling the width per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _capped_run_boundaries(anchors: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of equal anchors, splitting long runs since periodic text leaves them unbounded."""
    bounds = np.append(find_run_starts(anchors), len(anchors))
    oversized_runs = np.flatnonzero(bounds[1:] - bounds[:-1] > SEGMENT_WINDOWS)
    split_points = [
        np.arange(bounds[run] + SEGMENT_WINDOWS, bounds[run + 1], SEGMENT_WINDOWS)
        for run in oversized_runs
    ]
    return np.sort(np.concatenate([bounds, *split_points])) if split_points else bounds


def match_segments(
    segments: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``key``, ``start`` and ``end`` of repeated byte ranges. Segments must be sorted by ``anchor``.

    Complete anchor groups are buffered into shards of about ``INDEX_BYTES``, and each shard is indexed separately.
    """
    shard, shard_bytes = [], 0
    for group in rebatch_by_key(segments, "anchor"):
        shard.append(group)
        shard_bytes += group["data"].nbytes
        if shard_bytes >= INDEX_BYTES:
            yield _find_long_matches(pa.concat_batches(shard), window)
            shard, shard_bytes = [], 0
    if shard:
        yield _find_long_matches(pa.concat_batches(shard), window)


def _find_long_matches(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_binary(shard["data"])
    is_repeated = RunLengthIndex(data, offsets, window).matching_statistics() == window
    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    shift = shard["base"].to_numpy()[rows] - offsets[rows]
    return pa.record_batch(
        {
            "key": shard["key"].take(rows),
            "start": starts + shift,
            "end": stops + shift + window - 1,
        }
    )
