"""Test that cliques and tiles together link large near-duplicate clusters exactly, with work linear in cluster size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimforge.llm import linking
from claimforge.llm.crowds import split_skewed_buckets
from claimforge.llm.embedding_dedup import find_embedding_components
from claimforge.operators.joins import BROADCAST_ROWS_CONFIG_KEY
from claimforge.session import session_config
from tests.compare import assert_same_rows
from tests.llm.corpora import brute_force_components


def test_clique_is_linked_without_intra_clique_tiles(spark, monkeypatch):
    """Nodes are 1-D points: 5,000 identical points in all three buckets, and 12 outliers in one bucket each."""
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 50)
    bucket_expr = "explode(IF(id < 5000, array(0L, 1L, 2L), array(id % 3))) AS bucket"

    def fetch_content(df):
        return df.withColumns(
            {"copies": F.lit(2), "content": F.expr("IF(node < 5000, 0, node)")}
        )

    def is_same_position(positions, left, right):
        return positions.to_numpy()[left, None] == positions.to_numpy()[right]

    members, links = split_skewed_buckets(
        spark.range(5_012).selectExpr("id AS node", bucket_expr, "1 AS room"),
        fetch_content,
        is_same_position,
    )
    assert_same_rows(links, [(node, 0, 2 * 4_999) for node in range(5_000)])
    # The block of 12 outliers is paired with each of the clique's 100 blocks and with itself.
    assert linking.assign_tiles(members).count() == 5_000 + 12 * 101


@pytest.mark.parametrize("broadcast_rows", ["0", "500000"])
def test_overlapping_clusters_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 32)
    rng = np.random.default_rng(0)
    centroids = np.array([[1.0] + [0] * 15, [0.88, 0.47] + [0] * 14]).repeat(
        200, axis=0
    )
    vectors = centroids + rng.standard_normal(centroids.shape) * rng.uniform(
        0, 0.12, (len(centroids), 1)
    )
    vectors = np.vstack([vectors, vectors[::7], rng.standard_normal((100, 16))])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_linked = unit_vectors @ unit_vectors.T >= 0.9
    expected = brute_force_components(
        range(len(vectors)), lambda left, right: is_linked[left, right]
    )

    embeddings = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    with session_config(spark, {BROADCAST_ROWS_CONFIG_KEY: broadcast_rows}):
        result = find_embedding_components(
            embeddings, recall=1 - 1e-9, bucket_rows=64
        ).collect()
    assert_same_rows(
        result,
        [
            (node, links, component_id, node == component_id)
            for node, (component_id, links) in expected.items()
        ],
    )
