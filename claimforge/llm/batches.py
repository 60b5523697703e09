"""Arrow and NumPy helpers for functions that run on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def rebatch_by_bytes(
    batches: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split texts into batches of about ``batch_bytes``, regardless of row count. Nulls become empty strings."""
    for texts in batches:
        for start, stop in split_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
        ):
            yield texts[start:stop].fill_null("")


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding ``target_size`` by less than its last item."""
    bins = sizes_to_offsets(sizes)[:-1] // target_size
    return pairwise([*find_run_starts(bins).tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of :func:`flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an array with one list for each pair of consecutive offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from rows sorted by the integer ``key``. The caller must bound the group size."""
    buffered_slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            if buffered_slices and keys[start] != current_key:
                yield (
                    buffered_slices[0]
                    if len(buffered_slices) == 1
                    else pa.concat_batches(buffered_slices)
                )
                buffered_slices = []
            buffered_slices.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if buffered_slices:
        yield pa.concat_batches(buffered_slices)
