"""Test the run-length index and repeated-span removal against brute-force window counts."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimforge.llm import queries
from claimforge.llm.batches import flatten_binary
from claimforge.llm.repeats import annotate_repeated_spans
from claimforge.llm.run_index import RunLengthIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

DOCUMENT_SCHEMA = "doc_id long, text string"


def brute_force_remove_repeats(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for data, hashes in zip(encoded_texts, hashes_by_text):
        is_removed = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                is_removed[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        yield [tuple(span) for span in spans.tolist()], np.frombuffer(data, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_matches_brute_force(spark, texts, window, **options):
    rows = (
        annotate_repeated_spans(
            spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), window, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows
    ] == list(brute_force_remove_repeats(texts, window))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("\x00ab", max_size=25), min_size=1, max_size=5), st.integers(1, 20)
)
def test_matching_statistics(texts, max_length):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    prefix_counts = Counter(
        suffix[:length] for suffix in suffixes for length in range(1, len(suffix) + 1)
    )
    expected = [
        sum(
            prefix_counts[suffix[:n]] > 1
            for n in range(1, min(len(suffix), max_length) + 1)
        )
        for suffix in suffixes
    ]
    assert (
        RunLengthIndex(*flatten_binary(pa.array(texts)), max_length)
        .matching_statistics()
        .tolist()
        == expected
    )


def test_duplicates_do_not_add_index_runs():
    text = random_text(0, 200)
    single_copy_index, multi_copy_index = (
        RunLengthIndex(*flatten_binary(pa.array([text] * num_copies)), 400)
        for num_copies in (1, 50)
    )
    assert len(multi_copy_index.first_rows) == len(single_copy_index.first_rows)


def test_handles_exact_window_length_overlaps_document_boundaries_and_long_texts(spark):
    ascii_text = random_text(0, 400).replace("é", "e")
    exact_passage = ascii_text[:400]
    short_passage = ascii_text[400:799]
    split_passage = ascii_text[800:1300]
    long_text = random_text(1, 100_000)
    texts = [
        f"1{exact_passage}2",
        f"3{exact_passage}4",
        f"5{short_passage}6",
        f"7{short_passage}8",
        split_passage,
        split_passage[:250],
        split_passage[250:],
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        "ab" * 20_000,
        long_text,
        long_text[257_000:265_000],
        long_text[-400:],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("window", [7, 60])
def test_resplitting_skewed_anchors_preserves_result(spark, window):
    passage = random_text(0, 30)
    texts = [
        random_text(seed, 9) + passage[seed % 5 : 50 + seed] + random_text(-seed, 7)
        for seed in range(1, 150)
    ]
    assert_matches_brute_force(
        spark, texts + [random_text(999, 40)] * 40, window, anchor_bytes=2_000
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    shared = random_text(0, 20).replace("é", "e")
    docs = spark.createDataFrame(
        [(1, f"oneä{shared}étwo"), (2, f"sixĤ{shared}èten")], DOCUMENT_SCHEMA
    )
    result = annotate_repeated_spans(docs, 50).select("kept_bytes", "kept_text")
    assert_same_rows(
        result, [(b"one\xc3\xa9two", "onetwo"), (b"six\xc4\xa8ten", "sixten")]
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (random_text(seed, 20) for seed in range(3))
    docs = spark.createDataFrame(
        [(1, text_a), (1, text_a), (1, text_b), (None, text_c), (None, None)],
        DOCUMENT_SCHEMA,
    )
    result = annotate_repeated_spans(
        docs.withColumns(
            {name: F.lit("mine") for name in ("key", "data", "kept_text")}
        ),
        50,
    )
    expected = [(1, ""), (1, ""), (1, text_b), (None, text_c), (None, "")]
    assert_same_rows(
        result.select("doc_id", "kept_text", "key", "data"),
        [(*row, "mine", "mine") for row in expected],
    )


def test_handles_empty_input(spark):
    assert annotate_repeated_spans(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()


def test_repeated_passages_query_matches_brute_force(
    spark, sample_dir, sample_documents
):
    expected = []
    for doc, (spans, kept_bytes) in zip(
        sample_documents,
        brute_force_remove_repeats([doc["text"] for doc in sample_documents], 400),
    ):
        num_bytes = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
