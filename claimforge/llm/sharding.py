"""Shuffle a table into shards with a two-pass external shuffle, using only Spark expressions.

The first pass distributes rows uniformly into small buckets by a seeded hash. The second runs a Fisher-Yates
shuffle in each bucket. Concatenating the buckets gives a uniform permutation (Sanders, "Random permutations on
distributed, external and hierarchical memory", 1998), which is split into shards. Rows go through one Spark shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.draws import add_random_keys
from claimforge.llm.rows import row_hash, unpack_row
from claimforge.operators.ordering import with_running_totals

BUCKET_ROWS = 256


def shuffle_into_shards(
    df: DataFrame,
    keys: Sequence[str],
    num_shards: int,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    Shard sizes differ by at most one row. The order depends only on the seed and the data, not on partitioning
    or task retries. Null keys are treated as regular values. Rows with duplicate keys, including exact duplicates,
    are all kept and shuffled like any other row. Existing columns with the output names are overwritten, text of
    any length is preserved, and empty input produces empty output.

    Args:
        keys: The columns that identify a row. Rows with duplicate keys go through two additional shuffles.
        bucket_rows: The mean rows per bucket. A task buffers a whole bucket and spills if its rows are very large.
    """
    if num_shards < 1 or bucket_rows < 1:
        raise ValueError("shards and bucket_rows must be positive.")
    row_count = df.count()
    bucketed = add_random_keys(df, keys, seed).withColumn(
        "bucket", F.pmod("draw", F.lit(row_count // bucket_rows + 1))
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    bucket_totals = with_running_totals(
        bucket_sizes, [], ["bucket"], {"through": "size"}
    ).select("bucket", "size", "through")

    initial_index = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw", row_hash()))
        - 1
    )
    indexed = bucketed.join(bucket_totals, "bucket").withColumn("item", initial_index)
    shuffled_index = fisher_yates_position(
        F.col("item"), F.col("size"), F.xxhash64(F.lit(seed), "bucket")
    )
    position = F.col("through") - F.col("size") + shuffled_index

    shard = F.expr(f"int(position * {num_shards} div {max(row_count, 1)})")
    slot = F.expr(
        f"position - (shard * {row_count}L + {num_shards - 1}) div {num_shards}"
    )
    sharded = (
        indexed.withColumn("position", position)
        .withColumn("shard", shard)
        .withColumn("slot", slot)
    )
    return unpack_row(sharded, "shard", "slot")


def fisher_yates_position(index: Column, size: Column, seed: Column) -> Column:
    """Return the final position of the item at ``index`` after a Fisher-Yates shuffle of ``size`` items.

    Step t swaps index t with a random index up to t, derived by hashing the seed and the step. Each row can
    therefore replay its own swaps, which avoids building an array of the bucket and copying it on every swap.
    """

    def swap_target(step: Column) -> Column:
        return F.pmod(F.xxhash64(seed, step), step + 1)

    start = index.cast("long")
    return F.aggregate(
        F.sequence(start, size - 1),
        start,
        lambda pos, step: F.when(step == start, swap_target(step))
        .when(swap_target(step) == pos, step)
        .otherwise(pos),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write sharded rows to the new directory ``path`` and return a DataFrame that reads them back.

    The output is Parquet partitioned by ``shard``, with each file sorted by ``slot``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
