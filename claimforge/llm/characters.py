"""Decode texts into code point arrays and build character class lookup tables."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimforge.llm.batches import build_binary_array, flatten_binary

CODE_POINTS = 0x110000
SURROGATES = slice(0xD800, 0xE000)


class CharacterBatch(NamedTuple):
    """A batch of concatenated texts. Both offset arrays end with the total length."""

    data: np.ndarray
    code_points: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray


def decode_characters(texts: pa.Array) -> CharacterBatch:
    """Return the UTF-8 bytes and code points of non-null texts.

    The result also holds the byte offset of each character and the character offset of each text.
    """
    data, text_byte_offsets = flatten_binary(texts)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    byte_offsets = _character_offsets(data)
    return CharacterBatch(
        data,
        code_points,
        byte_offsets,
        np.searchsorted(byte_offsets, text_byte_offsets),
    )


def build_code_point_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by evaluating an Arrow predicate, such as ``utf8_is_alpha``, on every code point."""
    code_points = np.arange(CODE_POINTS, dtype=np.uint32)
    code_points[SURROGATES] = 0
    data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    characters = build_binary_array(data, _character_offsets(data)).cast(
        pa.large_string()
    )
    return predicate(characters).to_numpy(zero_copy_only=False)


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
