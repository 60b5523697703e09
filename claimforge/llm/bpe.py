"""Column functions for byte-level BPE, using a rank file in tiktoken format.

Each task processes about one megabyte of text at a time. ``pretokenize`` splits it into pieces with vectorized
scans, and ``merges`` encodes the distinct uncached pieces as token IDs. No shuffle is required.
"""

import base64
import copy
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimforge.llm.batches import (
    BATCH_BYTES,
    split_by_size,
    build_binary_array,
    rebatch_by_bytes,
    flatten_binary,
    build_list_array,
    sizes_to_offsets,
)
from claimforge.llm.characters import decode_characters
from claimforge.llm.merges import PairMerger
from claimforge.llm.pretokenize import Pretokenizer


def read_tokens(rank_file: str) -> pa.Array:
    """Read a file of ``<base64 bytes> <rank>`` lines and return its tokens in rank order."""
    lines = [line.split() for line in Path(rank_file).read_text().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens.keys() != set(range(len(lines))) or len(set(tokens.values())) != len(
        lines
    ):
        raise ValueError(
            f"Expected distinct tokens with the ranks 0 to {len(lines) - 1}: {rank_file}"
        )
    return pa.array([tokens[rank] for rank in range(len(tokens))], pa.large_binary())


def encode(text: Column | str, rank_file: str) -> Column:
    """Encode the full text as a struct of token ``ids`` and their starting UTF-8 byte ``offsets``.

    There are no special tokens. Null and empty texts produce empty lists, and invalid UTF-8 is encoded as U+FFFD.
    The result depends only on the text, regardless of its length or the other rows in its batch.
    """
    pretokenizer = Pretokenizer()
    base_merger = PairMerger(read_tokens(rank_file))
    token_lengths = pc.binary_length(base_merger.tokens).to_numpy()

    @F.arrow_udf("ids array<int>, offsets array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = copy.copy(base_merger)
        for texts in rebatch_by_bytes(batches):
            data, code_points, byte_offsets, text_offsets = decode_characters(texts)
            piece_offsets = np.append(
                pretokenizer.piece_starts(code_points, text_offsets), len(code_points)
            )
            piece_ids = merger.encode(
                build_binary_array(data, byte_offsets[piece_offsets])
            )
            ids = piece_ids.flatten().to_numpy()
            id_offsets = piece_ids.offsets.to_numpy()[
                np.searchsorted(piece_offsets, text_offsets)
            ]
            text_starts = np.repeat(
                byte_offsets[text_offsets[:-1]], np.diff(id_offsets)
            )
            token_starts = (
                sizes_to_offsets(token_lengths[ids])[:-1] - text_starts
            ).astype(np.int32)
            fields = [
                build_list_array(ids, id_offsets),
                build_list_array(token_starts, id_offsets),
            ]
            yield pa.StructArray.from_arrays(fields, ["ids", "offsets"])

    return encode_texts(F.make_valid_utf8(text))


def decode(ids: Column | str, rank_file: str) -> Column:
    """Decode a list of token IDs to bytes. A null list is treated as empty; null and unknown IDs are skipped."""
    tokens = pa.concat_arrays(
        [read_tokens(rank_file), pa.array([b""], pa.large_binary())]
    )
    unknown_id = len(tokens) - 1

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for start, stop in split_by_size(lengths, BATCH_BYTES // 4):
                flat_ids = (
                    id_lists[start:stop].flatten().fill_null(unknown_id).to_numpy()
                )
                data, token_offsets = flatten_binary(
                    tokens.take(
                        np.where(
                            (flat_ids < 0) | (flat_ids > unknown_id),
                            unknown_id,
                            flat_ids,
                        )
                    )
                )
                yield build_binary_array(
                    data, token_offsets[sizes_to_offsets(lengths[start:stop])]
                ).cast(pa.binary())

    return decode_ids(ids)
