"""Test embedding nearest-neighbour search and near-duplicate detection against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimforge.llm import linking, queries
from claimforge.llm.embedding_dedup import find_embedding_components
from claimforge.llm.multi_index import MultiIndex, fit_quantizer, lift_to_sphere
from claimforge.llm.neighbours import (
    SearchSettings,
    measure_recall,
    find_nearest_neighbours,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import brute_force_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
    [1.0, 1.0, 1.0],
]


def table(spark, matrix):
    return spark.createDataFrame(enumerate(matrix.tolist()), EMBEDDING_SCHEMA)


def measured_recall(neighbours_df, matrix, query_ids):
    """Validate ranks and scores, then return recall@20."""
    rows_by_query, hits = defaultdict(list), 0
    for row in neighbours_df.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:20]))
    return hits / (20 * len(rows_by_query))


def test_probing_retrieves_every_code_within_each_radius():
    vectors = np.random.default_rng(0).standard_normal((2_000, 6))
    quantizer = fit_quantizer(vectors[:200], 0)
    codes = quantizer.encode(lift_to_sphere(vectors, quantizer.centre)[0])
    distances = np.bitwise_count(codes ^ codes[7]).sum(axis=1)
    retrieved = []
    for radius, rows in MultiIndex(vectors, quantizer, sigmas=0).within(codes[7]):
        retrieved += rows.tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()


@pytest.mark.parametrize("kind", ["clustered", "uneven lengths", "far from the origin"])
def test_recall_across_multiple_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((3_000, 48))
    matrix = {
        "clustered": rng.standard_normal((30, 48)).repeat(100, axis=0) + 0.3 * noise,
        "uneven lengths": noise * rng.lognormal(0, 1, (3_000, 1)),
        "far from the origin": noise + 5,
    }[kind]
    corpus = table(spark, matrix)
    settings = SearchSettings(shard_rows=2_000, block_queries=60)
    neighbours_df = find_nearest_neighbours(
        corpus, corpus.filter("vec_id % 20 = 0"), settings
    )
    assert measured_recall(neighbours_df, matrix, range(0, 3_000, 20)) >= 0.9


def test_search_handles_ties_few_candidates_and_invalid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += list(enumerate(INVALID_EMBEDDINGS, start=10))
    corpus = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"id": F.lit(0), "score": F.lit("mine")}
    )
    query_df = corpus.filter("vec_id = 0 OR vec_id >= 10")
    expected = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0), (0, 4, 1, -1.0)]
    assert_same_rows(
        find_nearest_neighbours(corpus, query_df.union(query_df)), expected
    )
    assert find_nearest_neighbours(corpus.limit(0), corpus).isEmpty()
    assert find_nearest_neighbours(corpus, query_df.limit(0)).isEmpty()


def test_search_breaks_ties_by_smallest_id(spark):
    corpus = table(spark, np.tile([0.1, 0.7, 0.3], (300, 1)))
    neighbours_df = find_nearest_neighbours(
        corpus, corpus.filter("vec_id = 1"), SearchSettings(k=3, shard_rows=50)
    )
    assert_same_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def expected_components(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_linked = unit_vectors @ unit_vectors.T >= 0.9
    components = brute_force_components(
        range(len(matrix)), lambda left, right: is_linked[left, right]
    )
    return [
        (vec_id, links, component_id, vec_id == component_id)
        for vec_id, (component_id, links) in components.items()
    ]


def test_tiled_components_match_brute_force_for_clusters_duplicates_and_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 32)
    rng = np.random.default_rng(2)
    cluster = np.ones(24) + 0.3 * rng.standard_normal((150, 24))
    angles = np.arange(0, 3, 0.3)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    noise = rng.standard_normal((200, 24))
    matrix = rng.permutation(
        np.vstack([cluster, cluster[:5].repeat(20, axis=0), 1e3 * chain, noise])
    )
    result = find_embedding_components(
        table(spark, matrix), recall=0.999999, bucket_rows=16
    )
    assert_same_rows(result, expected_components(matrix))


def test_components_handle_invalid_embeddings_null_ids_and_duplicates(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1e200, 1e199]), (6, [0.0, 1.0])]
    rows += list(enumerate(INVALID_EMBEDDINGS * 2, start=10))
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"id": F.lit(0), "kept": F.lit("mine")}
    )
    expected = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[3:]]
    assert_same_rows(find_embedding_components(embeddings), expected)
    assert find_embedding_components(embeddings.limit(0)).isEmpty()


def test_embedding_queries_on_sample_data(spark, sample_dir):
    matrix = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    corpus = queries.read_table(spark, sample_dir, "embeddings")
    neighbours_df = queries.embedding_neighbours(spark, sample_dir)
    recall = measured_recall(neighbours_df, matrix, range(0, len(matrix), 20))
    assert (
        measure_recall(neighbours_df, corpus, corpus.filter("vec_id % 20 = 0"))
        == pytest.approx(recall)
        and recall >= 0.9
    )
    assert (
        measure_recall(
            neighbours_df.filter("rank <= 5"), corpus, corpus.filter("vec_id = 0")
        )
        == 0.25
    )
    assert_same_rows(
        queries.embedding_near_duplicates(spark, sample_dir),
        expected_components(matrix),
    )
