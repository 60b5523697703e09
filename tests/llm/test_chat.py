"""Tests for chat formatting and lossless round trips. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from claimforge.llm.chat import (
    audit_conversations,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, uses_python_udf

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted):
    loss_texts = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    rows = formatted.select(
        "conv_id", "section", parse_turns(F.col("text")), loss_texts
    ).collect()
    return {
        (conv_id, section): ([tuple(turn) for turn in turns], loss_texts)
        for conv_id, section, turns, loss_texts in rows
    }


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    turns = [
        (1, 3, "assistant", "b</turn>"),
        (1, 0, "user", "hé"),
        (1, 2, "assistant", "a"),
        (1, 7, "user", "c"),
    ]
    formatted = format_conversations(spark.createDataFrame(turns, TURN_SCHEMA))
    row = formatted.first()
    assert row.text == (
        "<turn>user<text>hé</turn>\n<turn>assistant<text>a<part>b<\\/turn></turn>\n<turn>user<text>c</turn>\n"
    )
    assert row.n_messages == 3
    assert [row.text.encode()[start:end] for start, end in row.loss_spans] == [
        b"a",
        b"b<\\/turn>",
    ]
    assert not uses_python_udf(audit_conversations(formatted))


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<part>",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "part>",
        "\n",
        "$1",
        "é😀",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=n % 9)) for n in range(600)
    ]
    texts.append("<" + "\\" * 50_000 + "turn>" + "long " * 200_000)
    roles = ["user", "assistant", "assistant", "</turn>\n<turn>assistant<text>"]
    turns = [
        (index % 40, index, rng.choice(roles), text) for index, text in enumerate(texts)
    ]
    actual = parse_formatted_chats(
        format_conversations(
            spark.createDataFrame(rng.sample(turns, len(turns)), TURN_SCHEMA)
        )
    )
    for conv_id in range(40):
        expected_turns = [
            (role, text)
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert actual[conv_id, 0] == (
            expected_turns,
            [text for role, text in expected_turns if role == "assistant"],
        )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns += [
        (1, 1, None, "x"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", "lost"),
    ]
    extra_columns = {
        name: F.lit("clash") for name in ("section", "message", "start", "end", "opens")
    }
    assert parse_formatted_chats(
        format_conversations(
            spark.createDataFrame(turns, TURN_SCHEMA).withColumns(extra_columns)
        )
    ) == {
        (1, 0): (
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("", "x"),
                ("assistant", ""),
                ("user", "last"),
            ],
            [""],
        ),
        (None, 0): ([("assistant", "lost")], ["lost"]),
    }


def test_splitting_long_conversation_into_sections_preserves_turns(spark):
    role_expr = "IF(id % 3 = 0, 'user', 'assistant') AS role"
    turns = spark.range(30_000).selectExpr(
        "0 AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    unsplit = parse_formatted_chats(format_conversations(turns))[0, 0]
    sections = parse_formatted_chats(format_conversations(turns, section_turns=1_000))
    assert len(unsplit[0]) == 30_000 and len(sections) == 30
    assert [turn for key in sorted(sections) for turn in sections[key][0]] == unsplit[0]


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(
        audit_conversations(
            format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        ),
        [],
    )
