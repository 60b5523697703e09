"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random

from pyspark.sql import functions as F

from claimforge.llm import jaccard_join, linking, queries
from claimforge.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import brute_force_components, random_text, random_words

DOCUMENT_SCHEMA = "doc_id long, text string"


def shingles(text):
    words = (text or "").lower().split()
    return (
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }
        if words
        else set()
    )


def brute_force_deduplicate(texts, threshold=0.8):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_linked(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return (
            overlap > 0
            and overlap / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            >= threshold
        )

    components = brute_force_components(shingle_sets, is_linked)
    return [
        (doc_id, component_id, links, doc_id == component_id)
        for doc_id, (component_id, links) in components.items()
    ]


def apply_random_edits(words, seed, num_edits):
    edited_words = list(words)
    for position, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(-seed, num_edits),
    ):
        edited_words[position] = word
    return " ".join(edited_words)


def test_splits_and_tiles_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    base_words = random_words(1, 150)
    passage = random_text(2, 60)
    chain_words = random_words(3, 400)
    texts = [
        apply_random_edits(base_words, 1_000 + seed, seed % 4) for seed in range(120)
    ]
    texts += [f"{passage} {random_text(2_000 + seed, 40)}" for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    random.Random(0).shuffle(texts)
    result = cluster_near_duplicates(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA),
        JoinSettings(small_bucket=8, recall=0.999),
    )
    assert_same_rows(result, brute_force_deduplicate(dict(enumerate(texts))))


def test_threshold_normalization_and_text_length_edge_cases(spark):
    words = random_words(1, 104)
    long_words = random_words(2, 200_000)
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "\n " + "\t ".join(words).upper(),
    ]
    texts += [None, None, "", " \n", "two words", "Two  words", "words two", "two"]
    texts += [" ".join(long_words), apply_random_edits(long_words, 3, 500)]
    texts += [" ".join(long_words[:150_000] + random_words(4, 50_000))]
    docs = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA).withColumns(
        {"key": F.lit(1), "id": F.lit(2)}
    )
    expected = brute_force_deduplicate(dict(enumerate(texts)))
    assert [row[1] for row in expected] == [
        0,
        0,
        2,
        0,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        12,
        14,
    ]
    assert_same_rows(cluster_near_duplicates(docs), expected)


def test_deduplicates_documents_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 30) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (7, None),
        (8, None),
    ]
    result = drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
            {"key": F.lit("mine"), "row": F.lit(0)}
        )
    )
    assert_same_rows(
        result,
        [
            (*row, "mine", 0)
            for row in [(5, text_a), (5, text_b), (None, text_c), (7, None), (8, None)]
        ],
    )


def test_adds_runs_when_split_depth_exceeds_estimate(spark, monkeypatch):
    settings, run_batches = JoinSettings(), []

    def fake_deep_split(nodes, runs, settings):
        run_batches.append(runs)
        return [nodes] * 11

    monkeypatch.setattr(jaccard_join, "_split_recursively", fake_deep_split)
    jaccard_join._build_candidate_buckets(spark.range(0), settings)
    assert len(run_batches) == 2 and run_batches[1].start == run_batches[0].stop
    assert (
        settings.recall_after([10] * run_batches[0].stop)
        < 0.99
        <= settings.recall_after([10] * run_batches[1].stop)
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()


def test_near_duplicate_clusters_query_matches_brute_force(
    spark, sample_dir, sample_documents
):
    expected = brute_force_deduplicate(
        {doc["doc_id"]: doc["text"] for doc in sample_documents}
    )
    assert_same_rows(queries.near_duplicate_clusters(spark, sample_dir), expected)
