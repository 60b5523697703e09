"""Test each corpus pipeline stage on a small synthetic corpus, and the pipeline end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimforge.llm import bpe, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, random_text

PASSAGE = random_text(100, 90).replace("é", "e")
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "score",
    "kept_text",
    "removed_spans",
    "position",
    "slot",
    "token_ids",
)


def documents(spark, *rows):
    """Build a DataFrame from (id, text, language, source) rows, adding ``n_chars`` and columns that conflict with operator columns."""
    docs = spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def test_language_filter_drops_unidentified_documents(spark):
    valid_rows = [(doc_id, random_text(doc_id, 400), "xx", "a") for doc_id in range(5)]
    valid_rows += [valid_rows[0], (None, random_text(9, 100_000), None, None)]
    rejected_rows = [
        (10, None, "xx", "a"),
        (11, "", "xx", "a"),
        (12, "12 34 !", "xx", "a"),
        (13, "λόγος", None, "a"),
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, *valid_rows, *rejected_rows), ""
    )
    assert_same_rows(filtered_df, documents(spark, *valid_rows))
    unlabelled_df = documents(spark, *rejected_rows)
    assert_same_rows(
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, ""),
        unlabelled_df,
    )


def test_near_duplicate_removal_keeps_first_document(spark):
    text = random_text(1, 50_000)
    expected = [
        (1, text, "xx", None),
        (4, None, None, "a"),
        (5, "", "xx", "a"),
        (None, PASSAGE, "xx", "a"),
    ]
    docs = documents(
        spark,
        *expected,
        expected[0],
        (2, text, "xx", "b"),
        (3, f"{text} more", "xx", "b"),
    )
    assert_same_rows(
        corpus_pipeline.keep_one_of_near_copies(spark, docs, ""),
        documents(spark, *expected),
    )


def test_removes_repeated_passages(spark):
    unchanged_rows = [
        (4, None, None, None),
        (5, "", "xx", "a"),
        (6, random_text(1, 100_000), "xx", "a"),
    ]
    rows_with_repeats = [
        (1, f"één({PASSAGE})", "xx", "a"),
        (None, f"[{PASSAGE}]", None, "a"),
        *[(3, PASSAGE, "xx", "a")] * 2,
    ]
    result = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, *rows_with_repeats, *unchanged_rows), ""
    )
    assert_same_rows(
        result,
        documents(
            spark, (1, "één()", "xx", "a"), (None, "[]", None, "a"), *unchanged_rows
        ),
    )


def test_largest_source_is_downsampled_and_interleaved(spark):
    small_source_rows = [
        (None, None, None, None),
        (1, "", "xx", None),
        *[(2, "x" * 1_000_000, "xx", None)] * 2,
    ] * 2
    docs = documents(
        spark,
        *small_source_rows,
        *((doc_id, "text", "xx", "web") for doc_id in range(100, 140)),
    )
    mixed = corpus_pipeline.level_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert [row.source for row in rows] == (["web"] * 12 + [None] * 4) * 2
    assert_same_rows(
        [row for row in rows if row.source is None],
        documents(spark, *small_source_rows),
    )


def test_token_encoding_round_trips(spark):
    rows = [
        (None, None, None, None),
        (1, "", "xx", "a"),
        *[(2, random_text(1, 100_000), "xx", "a")] * 2,
    ]
    encoded = corpus_pipeline.encode_tokens(spark, documents(spark, *rows), "")
    decoded = bpe.decode(
        "token_ids", queries.get_tokenizer_path(queries.BPE_RANKS)
    ).cast("string")
    assert_same_rows(
        encoded.select("doc_id", decoded),
        [(doc_id, text or "") for doc_id, text, *_ in rows],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_empty_input(spark, name, stage):
    docs = documents(spark)
    result = stage(spark, docs, "")
    assert result.isEmpty() and (result.dtypes == docs.dtypes or name == "bpe_encoding")


def test_pipeline_deduplicates_and_retains_most_documents(
    spark, sample_dir, sample_documents
):
    decoded = bpe.decode(
        "token_ids", queries.get_tokenizer_path(queries.BPE_RANKS)
    ).cast("string")
    rows = corpus_pipeline.run(spark, sample_dir).select("doc_id", decoded).collect()
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    assert len(dict(rows)) == len({texts[doc_id] for doc_id, _ in rows}) == len(rows)
    assert sum(text == texts[doc_id] for doc_id, text in rows) > 0.7 * len(texts)
