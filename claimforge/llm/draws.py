"""Assign each row a seeded random key, regardless of partitioning, duplicate keys or duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.rows import row_hash, pack_row
from claimforge.operators.joins import broadcast_if_small
from claimforge.workspace import materialize_with_count, materialize_as_parquet

COPIES_PER_CHUNK = 1_024


def add_random_keys(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Return each ``row`` with its own 64-bit random key, ``draw``, so that partitioning by it is uniform.

    Rows with unique ``keys`` hash only those columns, so no other column is read. Rows with duplicate keys,
    including null keys, hash all their columns together with their index among exact duplicates.
    """
    hashed_df = df.select(pack_row(df), F.xxhash64(F.lit(seed), *keys).alias("draw"))
    duplicate_keys, duplicate_key_count = materialize_with_count(
        hashed_df.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_key_count == 0:
        return hashed_df
    duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_key_count)
    return hashed_df.join(duplicate_keys, "draw", "anti").unionByName(
        _rehash_duplicates(hashed_df.join(duplicate_keys, "draw", "semi"), seed)
    )


def _rehash_duplicates(df: DataFrame, seed: int) -> DataFrame:
    """Rehash each row from its content and its index among exact duplicates.

    Duplicates are counted before the shuffle and numbered in chunks, so a heavily repeated row cannot skew a task.
    """
    chunks = (
        df.groupBy("row")
        .count()
        .withColumn("hash", row_hash())
        .withColumn(
            "first", F.expr(f"explode(sequence(0L, count - 1, {COPIES_PER_CHUNK}))")
        )
    )
    # Each chunk is a single row until exploded, so set the partition count to stop AQE coalescing small partitions.
    repartitioned_chunks = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hash", "first"
    )
    copies = repartitioned_chunks.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(first + {COPIES_PER_CHUNK}, count) - 1))"
        ),
    )
    return materialize_as_parquet(
        copies.select("row", F.xxhash64(F.lit(seed), "hash", "copy").alias("draw"))
    )
