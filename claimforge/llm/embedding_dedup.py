"""Near-duplicate detection for embeddings using random-hyperplane locality-sensitive hashing (LSH).

Two vectors at angle a lie on the same side of a random hyperplane with probability 1 - a / pi (Charikar,
"Similarity estimation techniques from rounding algorithms", STOC 2002). Each hash table buckets the vectors by
several such sign bits. Candidate pairs are verified by exact cosine similarity, and the resulting links are grouped
into connected components. The number of bits per table grows with the number of vectors, and the number of tables
grows with it to maintain the target recall.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm import linking
from claimforge.llm.batches import build_list_array
from claimforge.llm.crowds import CLIQUE_MARGIN, split_skewed_buckets
from claimforge.llm.vectors import (
    as_matrix,
    infer_vector_shape,
    normalize_rows,
    nullify_invalid_vectors,
)
from claimforge.workspace import materialize_as_parquet

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
BUCKET_ROWS = 256


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector: str = "embedding",
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per vector with its id, ``n_links``, ``component_id`` and ``kept``. Vectors are linked only if
    their cosine similarity, computed in double precision, is at least the threshold. ``n_links`` counts direct
    links, including identical vectors. ``component_id`` is the smallest id in the component, and that vector is
    marked as ``kept``.

    A vector has no links if it is null or zero, contains a null or non-finite element, or does not have the most
    common dimension in the input. Null ids sort last. Duplicate rows are linked to each other and get identical
    results. Other columns are ignored, and empty input returns an empty DataFrame.

    Args:
        recall: Minimum probability that a pair at the threshold shares a bucket.
        bucket_rows: Target bucket size for uniformly distributed vectors. Skewed buckets are split into tiles.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    dimension, row_count = infer_vector_shape(embeddings, id_column, vector)
    flip_prob = math.acos(threshold) / math.pi
    bits_per_table = max((row_count // bucket_rows).bit_length(), 1)
    num_tables = math.ceil(
        math.log1p(-recall) / math.log1p(-((1 - flip_prob) ** bits_per_table))
    )
    planes = np.random.default_rng(seed).standard_normal(
        (dimension, SKETCH_BITS + num_tables * bits_per_table)
    )
    max_hamming = (
        SKETCH_BITS * flip_prob
        + linking.SKETCH_SIGMAS * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        + 1
    )

    @F.arrow_udf("sketch array<long>, buckets array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        sign_bits = normalize_rows(as_matrix(vectors, dimension)) @ planes > 0
        offsets = np.arange(len(vectors) + 1)
        sketches = np.packbits(sign_bits[:, :SKETCH_BITS]).view(np.int64)
        keys = sign_bits[:, SKETCH_BITS:].reshape(-1, num_tables, bits_per_table) @ (
            1 << np.arange(bits_per_table)
        )
        buckets = (np.arange(num_tables) << bits_per_table | keys).ravel()
        fields = [
            build_list_array(sketches, offsets * SKETCH_WORDS),
            build_list_array(buckets, offsets * num_tables),
        ]
        return pa.StructArray.from_arrays(fields, ["sketch", "buckets"])

    def sketches_match(
        sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in (
            sketches.flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS).T
        ):
            distances += np.bitwise_count(word[left, None] ^ word[right])
        return distances <= max_hamming

    def vectors_match(
        vectors: pa.Array,
        left: np.ndarray,
        right: np.ndarray,
        cutoff: float = threshold,
    ) -> np.ndarray:
        unit_vectors = normalize_rows(as_matrix(vectors, dimension))
        return unit_vectors[left] @ unit_vectors[right].T >= cutoff

    items = nullify_invalid_vectors(
        embeddings, id_column, vector, dimension
    ).selectExpr(
        "*",
        "xxhash64(id, vector) AS key",
        "IF(vector IS NULL, NULL, array(xxhash64(1, vector), xxhash64(2, vector))) AS digest",
    )
    nodes = linking.deduplicate_by_digest(items, "vector")
    hashed = materialize_as_parquet(
        nodes.select("node", hash_vectors("vector").alias("signs")).select(
            "node", "signs.*"
        )
    )

    def join_vectors(df: DataFrame) -> DataFrame:
        return df.join(nodes.selectExpr("node", "copies", "vector AS content"), "node")

    buckets = hashed.selectExpr(
        "node", "sketch", "explode(buckets) AS bucket", "1 AS room"
    )
    in_clique = partial(
        vectors_match, cutoff=math.cos(math.acos(threshold) / 2) + CLIQUE_MARGIN
    )
    members, clique_links = split_skewed_buckets(buckets, join_vectors, in_clique)
    candidates = linking.add_earlier_buckets(
        linking.filter_by_sketch(linking.assign_tiles(members), sketches_match)
    )
    clusters = linking.classes(
        items,
        nodes,
        linking.compute_links(join_vectors(candidates), vectors_match).union(
            clique_links
        ),
    )
    return clusters.select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
    )
