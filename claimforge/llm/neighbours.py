"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

The corpus is partitioned into shards and the queries into blocks. Both are bounded in size and hash-partitioned by
id, so clusters of identical vectors do not cause skew. Each task indexes one shard, probes it with one query block,
reranks the candidates by their original vectors and returns k rows per query. A window function merges the results.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimforge.llm.multi_index import BruteForceIndex, MultiIndex, fit_quantizer
from claimforge.llm.vectors import (
    VectorShape,
    as_matrix,
    infer_vector_shape,
    nullify_invalid_vectors,
)
from claimforge.operators.ordering import top_k_per_group

SHARD_COMPONENTS = 1 << 23


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters and partition sizes.

    Attributes:
        recall: Target probability of retrieving the k-th neighbour. Closer neighbours have higher recall.
        sample_rows: Maximum number of rows, sampled by hash, used to fit the quantizer. All rows are indexed.
        shard_rows: Average number of rows per shard, reduced for very high-dimensional vectors.
    """

    k: int = 20
    recall: float = 0.95
    id_column: str = "vec_id"
    vector: str = "embedding"
    sample_rows: int = 4_096
    shard_rows: int = 32_768
    block_queries: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.k, self.sample_rows, self.shard_rows, self.block_queries) < 1
            or not 0.5 <= self.recall < 1
        ):
            raise ValueError(
                f"Expected positive sizes and a recall from 0.5 to below 1: {self}"
            )


DEFAULT_SETTINGS = SearchSettings()


def find_nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``query_id``, ``rank``, neighbour id and ``score`` for each query's approximate k nearest neighbours.

    ``score`` is the exact inner product in double precision, with ties broken by the smaller id. Each query
    excludes its own id, and returns all other rows if there are fewer than k.

    Rows are dropped if their id is null, or their vector is null or zero, contains a null or non-finite component
    or does not have the corpus's most common dimension. Duplicate corpus rows are separate candidates; queries are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    shape = infer_vector_shape(corpus, settings.id_column, settings.vector)
    sample_key = F.pmod(
        F.xxhash64(F.lit(settings.seed), "id"), F.lit(max(shape.rows, 1))
    )
    sampled = _filter_valid_vectors(corpus, shape, settings).filter(
        sample_key < settings.sample_rows
    )
    sample = (
        sampled.orderBy(sample_key, "id", "vector")
        .limit(settings.sample_rows)
        .toArrow()["vector"]
    )
    quantizer = fit_quantizer(
        as_matrix(sample, shape.dimension) if len(sample) else np.eye(shape.dimension),
        settings.seed,
    )
    build_index = partial(
        MultiIndex, coder=quantizer, sigmas=NormalDist().inv_cdf(settings.recall)
    )
    return _search(corpus, queries, shape, settings, build_index)


def measure_recall(
    retrieved: DataFrame,
    corpus: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> float | None:
    """Return recall@k of ``retrieved`` against a brute-force search, or None if there are no true neighbours."""
    exact = _search(
        corpus,
        queries,
        infer_vector_shape(corpus, settings.id_column, settings.vector),
        settings,
        BruteForceIndex,
    )
    join_keys = ["query_id", settings.id_column]
    hits = retrieved.select(join_keys).distinct().withColumn("hit", F.lit(1))
    return (
        exact.join(hits, join_keys, "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )


def _filter_valid_vectors(
    df: DataFrame, shape: VectorShape, settings: SearchSettings
) -> DataFrame:
    return nullify_invalid_vectors(
        df, settings.id_column, settings.vector, shape.dimension
    ).dropna()


def _search(
    corpus: DataFrame,
    queries: DataFrame,
    shape: VectorShape,
    settings: SearchSettings,
    build_index: Callable[[np.ndarray], BruteForceIndex],
) -> DataFrame:
    k, dimension = settings.k, shape.dimension

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(shard) and len(block):
            ids = shard["id"].to_pylist()
            index = build_index(as_matrix(shard["vector"], dimension))
            for query_row, (query_id, query) in enumerate(
                zip(block["id"].to_pylist(), as_matrix(block["vector"], dimension))
            ):
                top_rows, scores = index.search(
                    query,
                    k,
                    range(bisect_left(ids, query_id), bisect_right(ids, query_id)),
                )
                results.append((np.full(len(top_rows), query_row), top_rows, scores))
        query_rows, top_rows, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": block["id"].take(query_rows),
                "id": shard["id"].take(top_rows),
                "score": scores,
            }
        )

    valid_corpus = _filter_valid_vectors(corpus, shape, settings)
    id_type = valid_corpus.schema["id"].dataType.simpleString()
    queries_by_id = _filter_valid_vectors(queries, shape, settings).groupBy(
        F.col("id").cast(id_type).alias("id")
    )
    unique_queries = queries_by_id.agg(F.max("vector").alias("vector"))
    shard_axis = (
        "shard",
        shape.rows // max(min(settings.shard_rows, SHARD_COMPONENTS // dimension), 1)
        + 1,
    )
    block_axis = ("block", unique_queries.count() // settings.block_queries + 1)
    tiles = _group_by_tile(valid_corpus, shard_axis, block_axis).cogroup(
        _group_by_tile(unique_queries, block_axis, shard_axis)
    )
    shard_results = tiles.applyInArrow(
        search_shard, f"query_id {id_type}, id {id_type}, score double"
    )
    ranked = top_k_per_group(
        shard_results, ["query_id"], [F.desc("score"), F.asc("id")], k
    )
    return ranked.select(
        "query_id",
        F.col("position").alias("rank"),
        F.col("id").alias(settings.id_column),
        "score",
    )


def _group_by_tile(
    vectors: DataFrame,
    partition_axis: tuple[str, int],
    replication_axis: tuple[str, int],
) -> GroupedData:
    """Group by shard and block, hash-partitioning along one ``(name, count)`` axis and replicating along the other."""
    return vectors.selectExpr(
        "id",
        "vector",
        "pmod(xxhash64(id), {1}) AS {0}".format(*partition_axis),
        "explode(sequence(0L, {1} - 1)) AS {0}".format(*replication_axis),
    ).groupBy("shard", "block")
