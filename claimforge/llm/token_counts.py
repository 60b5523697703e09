"""Count tokens with a SentencePiece or Hugging Face ``tokenizers`` model.

Long texts are split into chunks at boundaries that no token spans. Chunks are tokenized in batches of similar
byte size, and only the counts are returned to Spark. The tokenizer's memory use is therefore independent of both
the longest text and the number of rows in an Arrow batch, and no shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimforge.llm.batches import split_by_size, rebatch_by_bytes

CHUNK_CHARS = 2_048
ENCODE_BATCH_BYTES = 1 << 18

# A single space between alphanumeric characters. Tokenizers that split on whitespace start a new token there.
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


def token_count(
    text: Column | str,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    batch_bytes: int = ENCODE_BATCH_BYTES,
) -> Column:
    """Count the tokens in the full text, without BOS/EOS tokens, truncation or padding.

    Null and empty texts have 0 tokens, and invalid UTF-8 is replaced with U+FFFD. A span without a safe boundary
    is encoded as a single chunk. The result depends only on the text, so duplicate rows get the same count.

    Args:
        tokenizer_path: Path to a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file, read on the driver.
        chunk_chars: The target chunk length in characters. Each chunk extends to the next safe boundary.
        batch_bytes: The target number of bytes per tokenizer call.
    """
    load_tokenizer = {".model": _load_sentencepiece, ".json": _load_hf_tokenizer}.get(
        Path(tokenizer_path).suffix
    )
    if load_tokenizer is None:
        raise ValueError(f"Expected a .model or .json tokenizer: {tokenizer_path}")
    model_bytes = Path(tokenizer_path).read_bytes()

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_chunk_tokens, chunk_prefix = load_tokenizer(model_bytes)
        for texts in rebatch_by_bytes(batches, batch_bytes):
            chunks_by_row = [
                split_text(document, chunk_chars, chunk_prefix)
                for document in texts.to_pylist()
            ]
            chunks = [chunk for row_chunks in chunks_by_row for chunk in row_chunks]
            row_indices = np.repeat(
                np.arange(len(chunks_by_row)),
                [len(row_chunks) for row_chunks in chunks_by_row],
            )
            counts = np.zeros(len(chunks_by_row), np.int64)
            for start, stop in split_by_size(
                np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
            ):
                np.add.at(
                    counts,
                    row_indices[start:stop],
                    count_chunk_tokens(chunks[start:stop]),
                )
            yield pa.array(counts)

    return count_tokens(F.make_valid_utf8(text))


def split_text(text: str, chunk_chars: int, chunk_prefix: str | None) -> list[str]:
    """Split ``text`` into chunks without changing its total token count.

    ``chunk_prefix`` replaces the space at each split. It is empty if the tokenizer prepends a space to every input,
    and None if tokens can span words, in which case the text cannot be split safely.
    """
    chunks, start, prefix = [], 0, ""
    while chunk_prefix is not None and (
        boundary := SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        chunks.append(prefix + text[start : boundary.start()])
        start, prefix = boundary.end(), chunk_prefix
    return [*chunks, prefix + text[start:]]


BatchTokenCounter = Callable[[list[str]], list[int]]


def _load_sentencepiece(model_bytes: bytes) -> tuple[BatchTokenCounter, str | None]:
    model = SentencePieceProcessor(model_proto=model_bytes)

    def count_chunk_tokens(chunks: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(chunks, num_threads=1)]

    return count_chunk_tokens, _detect_chunk_prefix(
        model.id_to_piece(list(range(len(model)))), model.encode
    )


def _load_hf_tokenizer(model_bytes: bytes) -> tuple[BatchTokenCounter, str | None]:
    model = Tokenizer.from_buffer(model_bytes)
    model.no_truncation()
    model.no_padding()

    def count_chunk_tokens(chunks: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in model.encode_batch_fast(chunks, add_special_tokens=False)
        ]

    tokens = model.decode_batch(
        [[token_id] for token_id in range(model.get_vocab_size())],
        skip_special_tokens=False,
    )
    return count_chunk_tokens, _detect_chunk_prefix(
        tokens, lambda text: model.encode(text, add_special_tokens=False).ids
    )


def _detect_chunk_prefix(
    tokens: list[str], encode: Callable[[str], list[int]]
) -> str | None:
    """Return the prefix that makes a chunk encode as if it followed a space, or None if splitting is unsafe."""
    if any(SAFE_BOUNDARY.search(token.replace(SPACE_MARKER, " ")) for token in tokens):
        return None
    return next(
        (
            prefix
            for prefix in ("", " ")
            if encode("one") + encode(f"{prefix}two") == encode("one two")
        ),
        None,
    )
