"""Test the external shuffle: exact Fisher-Yates ordering, balanced shards with contiguous slots, and output files."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimforge.llm import queries
from claimforge.llm.sharding import (
    fisher_yates_position,
    shuffle_into_shards,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import uses_python_udf


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_positions_match_in_memory_fisher_yates(spark):
    position = fisher_yates_position(F.col("id"), F.lit(300).cast("long"), F.lit(5))
    steps = sorted(
        spark.range(300)
        .select("id", F.expr("pmod(xxhash64(5, id), id + 1)"), position)
        .collect()
    )
    array = list(range(300))
    for step, swap_index, _ in steps:
        array[step], array[swap_index] = array[swap_index], array[step]
    assert [array.index(item) for item in range(300)] == [
        position for _, _, position in steps
    ]


def test_bucket_permutations_are_uniformly_distributed(spark):
    positions = [
        fisher_yates_position(F.lit(item), F.lit(3).cast("long"), F.col("id"))
        for item in range(3)
    ]
    permutation_counts = Counter(
        map(tuple, spark.range(6_000).select(positions).collect())
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1_120 for count in permutation_counts.values()
    )


def test_order_depends_on_seed_not_partitioning(spark):
    docs = spark.range(1_003).withColumn("text", F.lit("one text for all"))
    shuffled = shuffle_into_shards(docs, ["id"], 7, bucket_rows=20).collect()
    assert_balanced_and_contiguous(shuffled, 7)
    assert_same_rows(
        shuffle_into_shards(docs.repartition(3), ["id"], 7, bucket_rows=20), shuffled
    )
    assert (
        len(
            set(shuffle_into_shards(docs, ["id"], 7, seed=1, bucket_rows=20).collect())
            & set(shuffled)
        )
        < 10
    )


@pytest.mark.parametrize("shards", [1, 4, 400])
def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark, shards):
    rows = [(None, None), (None, ""), (1, "x" * 2_000_000), (2, "b"), *[(2, "a")] * 300]
    schema = "id long, text string, SLOT int, row int, `a.b` int"
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], schema)
    sharded = shuffle_into_shards(docs, ["id"], shards, bucket_rows=4)
    assert sharded.columns == [
        "id",
        "text",
        "row",
        "a.b",
        "shard",
        "slot",
    ] and not uses_python_udf(sharded)
    result = sharded.collect()
    assert_balanced_and_contiguous(result, shards)
    assert_same_rows([row[:4] for row in result], [(*row, 2, 3) for row in rows])


def test_skewed_keys_and_duplicate_rows_are_spread_across_shards(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    text_expr = "IF(id % 3 = 1, 'same', string(id)) AS text"
    docs = spark.range(30_000).selectExpr(key_expr, text_expr, "map('a', 1) AS tags")
    rows = shuffle_into_shards(docs, ["key"], 10).drop("tags").collect()
    assert_balanced_and_contiguous(rows, 10)
    assert Counter(row[:2] for row in rows) == Counter(
        map(tuple, docs.drop("tags").collect())
    )
    shard_key_counts = Counter((row.shard, row.key) for row in rows)
    assert all(
        880 < shard_key_counts[shard, key] < 1_120
        for shard in range(10)
        for key in (None, -1)
    )
    assert set(
        shuffle_into_shards(docs.repartition(5), ["key"], 10).drop("tags").collect()
    ) == set(rows)


@pytest.mark.parametrize("row_count", [0, 500])
def test_shard_files_are_sorted_by_slot(spark, tmp_path, row_count):
    sharded = shuffle_into_shards(spark.range(row_count), ["id"], 3, bucket_rows=16)
    assert_same_rows(
        write_shards(sharded, str(tmp_path / "out")).select(sharded.columns), sharded
    )
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffled_shards_query_assigns_every_document(
    spark, sample_dir, sample_documents
):
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sample_documents}
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows") for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
