"""Test token counts against the reference tokenizer libraries run on unchunked texts."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimforge.llm import queries
from claimforge.llm.token_counts import split_text, token_count
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

MODEL = queries.COUNTING_TOKENIZER


def make_reference_token_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    path = queries.get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        " x ".join(filter(None, EDGE_CASE_TEXTS)),
        random_text(0, 20_000),
        "a",
        "a",
    ]
    docs = spark.createDataFrame(enumerate(texts), "n_tokens int, text string")
    result = docs.select(
        "n_tokens", token_count("text", path, chunk_chars=1, batch_bytes=500)
    )
    count_tokens = make_reference_token_counter(path)
    assert_same_rows(
        result, [(index, count_tokens(text)) for index, text in enumerate(texts)]
    )


def test_splits_long_text_into_short_chunks_losslessly():
    text = random_text(1, 5_000)
    chunks = split_text(text, 100, " ")
    assert "".join(chunks) == text and max(map(len, chunks)) < 120
    assert split_text(text, 100, None) == [text]


def test_invalid_utf8_counts_as_replacement_characters(spark):
    path = queries.get_tokenizer_path(MODEL)
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert invalid_df.select(token_count("text", path)).first()[
        0
    ] == make_reference_token_counter(path)("a�b")


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert (
        spark.createDataFrame([], "text string")
        .select(token_count("text", queries.get_tokenizer_path(MODEL)))
        .isEmpty()
    )
    with pytest.raises(ValueError, match="tokenizer"):
        token_count("text", "ranks.txt")


def test_token_counts_query_matches_reference_tokenizer(
    spark, sample_dir, sample_documents
):
    count_tokens = make_reference_token_counter(queries.get_tokenizer_path(MODEL))
    expected_counts = [
        (row["doc_id"], len(row["text"].encode()), count_tokens(row["text"]))
        for row in sample_documents
    ]
    result = queries.token_counts(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_same_rows(result, [(*row, row[2] > 4096) for row in expected_counts])
