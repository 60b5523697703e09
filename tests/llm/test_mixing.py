"""Test source mixing: in every prefix of the output, source counts stay within one block of their targets."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimforge.llm import queries
from claimforge.llm.mixing import (
    allocate_slots,
    schedule_earliest_deadline_first,
    compute_capped_weights,
    mix_sources,
)
from tests.compare import assert_same_rows


def largest_deviation(sources, target_shares):
    """Return the maximum absolute deviation of any source's count from its target over all prefixes."""
    counts, deviation = Counter(), 0
    for length, source in enumerate(sources, start=1):
        counts[source] += 1
        deviation = max(
            deviation,
            *(
                abs(counts[name] - share * length)
                for name, share in target_shares.items()
            ),
        )
    return deviation


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 700 THEN 'web' WHEN id < 730 THEN 'books' WHEN id < 800 THEN 'spam' END AS source"
    return spark.range(1_000).selectExpr("id AS doc_id", source_expr)


@given(st.lists(st.floats(1e-6, 1e6), min_size=1, max_size=12), st.integers(12, 200))
def test_schedule_is_proportionate_fair(weights, period):
    quotas = allocate_slots(weights, period)
    assert sum(quotas) == period and min(quotas) >= 1
    order = [
        source_index for source_index, _ in schedule_earliest_deadline_first(quotas)
    ]
    assert (
        largest_deviation(
            order * 2,
            {source_index: quota / period for source_index, quota in enumerate(quotas)},
        )
        < 1
    )


def test_schedules_blocks_between_release_and_deadline_and_oversamples_small_sources(
    docs,
):
    weights = {"web": 5, "books": 3, None: 2, "spam": 0, "absent": 9}
    mixed = mix_sources(docs, weights, 803, period=10).orderBy("position").collect()
    assert [row.position for row in mixed] == list(range(803))
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    assert (
        largest_deviation(
            [row.source for row in mixed], {"web": 0.5, "books": 0.3, None: 0.2}
        )
        < 4
    )

    books = [row for row in mixed if row.source == "books"]
    assert [row.epoch for row in books] == [index // 30 for index in range(len(books))]
    assert {row.doc_id for row in books[:30]} == set(range(700, 730))
    assert len({(row.doc_id, row.epoch) for row in mixed}) == 803
    assert_same_rows(mix_sources(docs.repartition(5), weights, 803, period=10), mixed)


def test_max_epochs_leaves_positions_unfilled(docs):
    mixed = mix_sources(docs, {"web": 1, "books": 1}, 400, max_epochs=2)
    assert_same_rows(mixed.groupBy("source").count(), [("web", 200), ("books", 60)])


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        (None, "a", None),
        (None, "a", ""),
        (1, "a", "x" * 2_000_000),
        (2, "a", "twice"),
        (2, "a", "twice"),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("rank", "row", "size", "Position")
    }
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).withColumns(conflicting_columns)
    mixed = mix_sources(docs, {"a": 1}, 5)
    assert_same_rows(mixed.select(docs.columns[:-1]), docs.drop("Position"))
    assert_same_rows(mixed.select("position"), [(position,) for position in range(5)])


def test_handles_empty_input_and_rejects_too_many_sources(docs):
    assert mix_sources(docs.limit(0), compute_capped_weights({}), 10).isEmpty()
    with pytest.raises(ValueError, match="more than 3 values"):
        mix_sources(docs, {"web": 1}, 10, period=3)


def test_caps_weights_only_for_above_average_sources():
    assert compute_capped_weights({"web": 700, "books": 1, None: 199}) == {
        "web": 300,
        "books": 1,
        None: 199,
    }


def test_source_mixture_query_matches_corpus_size_and_target_shares(
    spark, sample_dir, sample_documents
):
    mixed = queries.source_mixture(spark, sample_dir).orderBy("position").collect()
    sqrt_counts = {
        name: count**0.5
        for name, count in Counter(doc["source"] for doc in sample_documents).items()
    }
    target_shares = {
        name: weight / sum(sqrt_counts.values()) for name, weight in sqrt_counts.items()
    }
    assert (
        len(mixed) == len(sample_documents)
        and largest_deviation([row.source for row in mixed], target_shares) < 4
    )
