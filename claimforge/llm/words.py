"""Word tokenization, script detection and character n-gram hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimforge.llm.batches import build_binary_array, expand_ranges
from claimforge.llm.characters import (
    CODE_POINTS,
    decode_characters,
    build_code_point_table,
)

# Unicode blocks of the most common scripts, as inclusive code point ranges. Japanese mixes kana and Han
# within words, so they are treated as one script. Letters in all other blocks share a fallback script ID.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x323AF),
    ],
}
NO_LETTER = 0
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

NGRAM_ORDERS = 4
NGRAM_HASH_BITS = 17
# An odd constant with well-mixed bits: 2^32 divided by the golden ratio.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID (below ``NUM_SCRIPTS``), or ``NO_LETTER`` for non-letters."""
    script_lookup = np.full(CODE_POINTS, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_lookup[first : last + 1] = script_id
    script_lookup[~build_code_point_table(pc.utf8_is_alpha)] = NO_LETTER
    return script_lookup


class Words(NamedTuple):
    """Each word's text index, start and length in code points, script ID, and index into the ``forms`` vocabulary."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    form: np.ndarray
    forms: pa.Array


def split_words(texts: pa.Array, script_lookup: np.ndarray) -> Words:
    """Split texts into words (maximal runs of letters in the same script), in reading order."""
    data, code_points, byte_offsets, text_offsets = decode_characters(texts)
    script_ids = script_lookup.take(code_points)
    is_boundary = np.zeros(len(script_ids) + 1, bool)
    is_boundary[1:-1] = script_ids[1:] != script_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(script_ids[boundaries[:-1]] != NO_LETTER)
    starts = boundaries[word_runs]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    encoded = (
        build_binary_array(data, byte_offsets[boundaries])
        .take(word_runs)
        .dictionary_encode()
    )
    vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
    word_ids = encoded.indices.to_numpy()
    return Words(
        text_indices,
        starts - text_offsets[text_indices],
        boundaries[word_runs + 1] - starts,
        script_ids[starts],
        word_ids,
        vocabulary,
    )


def hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word into ``2 ** NGRAM_HASH_BITS`` buckets.

    Returns a matrix of bucket IDs with one row per n-gram order, and each word's column offset. A word has one
    column per letter plus one for its end marker. N-grams that would start before the word are padded.
    """
    _, code_points, _, letter_offsets = decode_characters(words)
    offsets = letter_offsets + np.arange(len(letter_offsets))
    letters = np.full(offsets[-1], ord(" "), np.uint32)
    letters[expand_ranges(offsets[:-1], np.diff(letter_offsets))] = code_points
    hashes = np.empty((NGRAM_ORDERS, len(letters)), np.uint32)
    prefix_hashes = np.zeros_like(letters)
    for order in range(NGRAM_ORDERS):
        hashes[order] = (
            (prefix_hashes ^ prefix_hashes >> 15) + letters
        ) * NGRAM_HASH_MULTIPLIER
        prefix_hashes = np.roll(hashes[order], 1)
        prefix_hashes[offsets[:-1]] = (order + 1) * CODE_POINTS
    return hashes >> (32 - NGRAM_HASH_BITS), offsets
