"""Independent uniform sampling for each tree, deterministic regardless of partitioning.

Rows are logically ordered by a hash bucket of their features and then by the feature values. Each tree
samples positions in that order. Bucket counts map each position to a bucket, so only the sampled buckets
are shuffled. No row key is required, and duplicate rows are sampled in proportion to their frequency.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions

ROWS_PER_BUCKET = 16
MAX_BUCKETS = 1 << 18


def sample_rows_per_tree(
    df: DataFrame,
    row_count: int,
    features: Sequence[str],
    trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per tree without replacement, returning ``tree_id`` and the features.

    Scans ``df`` twice.
    """
    bucket_count = min(1 + row_count // ROWS_PER_BUCKET, MAX_BUCKETS)
    bucketed_df = df.selectExpr(
        *(f"double({feature}) AS {feature}" for feature in features)
    ).withColumn("_bucket", F.expr(f"pmod(xxhash64(*), {bucket_count})"))
    bucket_sizes = bucketed_df.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    # Safe to broadcast: there are trees * sample_size positions regardless of data size.
    positions_df = F.broadcast(
        df.sparkSession.createDataFrame(
            _sample_positions(bucket_sizes, trees, sample_size, seed)
        )
    )
    bucket_window = Window.partitionBy("_bucket").orderBy(*features)
    return (
        bucketed_df.join(positions_df, "_bucket", "semi")
        .groupBy("_bucket", *features)
        .agg(*alias_expressions(_copies="count(*)"))
        .withColumn("_end", F.sum("_copies").over(bucket_window))
        .join(positions_df, "_bucket")
        .filter("_offset >= _end - _copies AND _offset < _end")
        .select("tree_id", *features)
    )


def _sample_positions(
    bucket_sizes: pa.Table, trees: int, sample_size: int, seed: int
) -> pa.Table:
    sizes = bucket_sizes["count"].to_numpy()
    end_offsets = sizes.cumsum()
    rng = np.random.default_rng(seed)
    positions = np.concatenate(
        [rng.choice(end_offsets[-1], sample_size, replace=False) for _ in range(trees)]
    )
    bucket_indices = end_offsets.searchsorted(positions, side="right")
    return pa.table(
        {
            "tree_id": np.repeat(np.arange(trees, dtype=np.int32), sample_size),
            "_bucket": bucket_sizes["_bucket"].to_numpy()[bucket_indices],
            "_offset": positions - (end_offsets - sizes)[bucket_indices],
        }
    )
