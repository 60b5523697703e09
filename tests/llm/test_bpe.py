"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimforge.llm import bpe, merges, queries
from claimforge.llm.characters import decode_characters
from claimforge.llm.pretokenize import Pretokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, random_words

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return queries.get_tokenizer_path(queries.BPE_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    token_ranks = {
        token: rank for rank, token in enumerate(bpe.read_tokens(ranks).to_pylist())
    }
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.text("'' strevmldS1½!\n\t \x1cé中", max_size=12), min_size=1, max_size=4
    )
)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    batch = decode_characters(pa.array(texts))
    joined = "".join(texts)
    starts = pretokenizer.piece_starts(batch.code_points, batch.text_offsets).tolist()
    pieces = [joined[start:stop] for start, stop in pairwise([*starts, len(joined)])]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_merges_match_tiktoken_across_lengths_with_cache_eviction(
    ranks, library, monkeypatch
):
    monkeypatch.setattr(merges, "CACHED_PIECES", 20)
    merger = merges.PairMerger(bpe.read_tokens(ranks))
    for seed in range(3):
        letters = "".join(random_words(seed, 100, "aatheé"))
        pieces = [
            source[:length]
            for length in range(1, 150)
            for source in (letters, "a" * 150, "=" * 150)
        ]
        encoded = merger.encode(
            pa.array([piece.encode() for piece in pieces], pa.large_binary())
        )
        assert encoded.to_pylist() == [
            library.encode_ordinary(piece) for piece in pieces
        ]
        assert len(merger.cached_pieces) <= len(merger.tokens) + 20


def test_ids_and_offsets_match_tiktoken_and_text_round_trips(spark, ranks, library):
    every_seventh_code_point = "a".join(
        chr(point) for point in range(0, 0x33000, 7) if not 0xD800 <= point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        every_seventh_code_point,
        random_text(0, 200_000),
    ]
    docs = spark.createDataFrame(enumerate(texts), "ids int, text string")
    encoded = docs.select(
        docs.ids.alias("number"), bpe.encode("text", ranks).alias("tokens")
    )
    for index, tokens, decoded in encoded.withColumn(
        "decoded", bpe.decode("tokens.ids", ranks)
    ).collect():
        text = texts[index] or ""
        assert tokens.ids == library.encode_ordinary(text)
        assert (
            tokens.offsets
            == list(
                accumulate(map(len, library.decode_tokens_bytes(tokens.ids)), initial=0)
            )[:-1]
        )
        assert decoded == text.encode()


def test_handles_batches_without_text(spark, ranks):
    for rows in ([], [(None,), ("",)]):
        docs = spark.createDataFrame(rows, "text string").coalesce(1)
        assert_same_rows(
            docs.select(bpe.decode(bpe.encode("text", ranks).ids, ranks)),
            [(b"",)] * len(rows),
        )


def test_decode_skips_null_and_unknown_ids(spark, ranks, library):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6, *library.encode_ordinary("ok")],)],
        "ids array<int>",
    )
    assert_same_rows(ids_df.select(bpe.decode("ids", ranks)), [(b"",), (b"ok",)])


def test_round_trip_query_returns_token_count_and_hashes_per_document(
    spark, sample_dir, sample_documents, library
):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        map(build_expected_row, sample_documents),
    )
