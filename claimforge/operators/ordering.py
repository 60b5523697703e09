"""Top-k, ranks, running totals and quantiles that never sort a whole group in one task.

A standard window processes each group in a single task, which fails when the data is skewed toward one patient
or file, or when there is no partition key. Ranks and running totals therefore range-partition the rows into
slices at sampled split points, apply the window within each slice, and add offsets from the group's preceding
slices. Sampling only affects load balancing; the results are always exact.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimforge.functions.columns import alias_expressions
from claimforge.operators.joins import NUM_SALTS
from claimforge.workspace import materialize_with_count

SPLIT_POINTS_PER_PARTITION = 16
MAX_SPLIT_POINTS = 10_000

QUANTILE_ERROR = 1e-4
EXACT_QUANTILE_VALUES = 100_000


def top_k(df: DataFrame, order_by: Sequence[Column], k: int | None) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, or all rows for None. Each task keeps only its local top ``k``."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if k is None else sorted_df.limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``position``.

    Spark pushes limits of up to 1,000 below the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals and a ``previous`` struct with the preceding row's ``order_by`` values.

    Args:
        group_by: Non-null grouping columns. May be empty.
        order_by: Columns that uniquely identify a row within its group, sorted ascending.
        totals: Maps each output column to a non-null expression to sum from the first row through the current row.
    """
    sliced_df = _assign_slices(df, group_by, order_by)
    slice_window = Window.partitionBy("_group", *group_by, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = sliced_df.withColumns(
        {
            name: F.sum(F.expr(expr)).over(running_window)
            for name, expr in totals.items()
        }
        | {"previous": F.lag(F.struct(*order_by)).over(slice_window)}
    )
    return local_totals.join(
        _compute_slice_offsets(sliced_df, group_by, order_by, totals),
        [*group_by, "_slice"],
        "left",
    ).selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in totals),
        "coalesce(previous, _carried_previous) AS previous",
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], measure: str, rank_column: str
) -> DataFrame:
    """Add ``rank_column``, the SQL ``RANK`` within each group by descending ``measure``, which must be non-null."""
    sliced_df = _assign_slices(
        df.withColumn("_order", -F.col(measure)), group_by, ["_order"]
    )
    # All rows in an odd-numbered slice tie at local rank 1, so large ties can be salted without changing the result.
    tie_salt = F.expr(f"IF(_slice % 2 = 1, pmod(xxhash64(*), {NUM_SALTS}), 0)")
    slice_window = Window.partitionBy(*group_by, "_slice", "_salt").orderBy("_order")
    local_ranks = sliced_df.withColumn("_salt", tie_salt).withColumn(
        rank_column, F.rank().over(slice_window)
    )
    offsets = _compute_slice_offsets(sliced_df, group_by, ["_order"], {"rows": "1"})
    return local_ranks.join(offsets, [*group_by, "_slice"], "left").selectExpr(
        *df.columns, f"{rank_column} + coalesce(_carried_rows, 0) AS {rank_column}"
    )


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_is_cut``, true for groups containing a split point, and ``_slice``, which is 0 for all other groups.

    In a split group, rows between split points get an even slice number and rows equal to a split point get the
    odd number in between.
    """
    df, row_count = materialize_with_count(df)
    sort_key = F.struct(*group_by, *order_by)
    group_hash = F.xxhash64(F.lit(0), *group_by)
    sample_df = _sample_split_points(
        df.select(sort_key.alias("key"), group_hash.alias("group")), row_count
    )
    # Embed the split points in the plan as literals so that every consumer sees the same slice boundaries.
    split_points_json, split_count, split_groups = sample_df.selectExpr(
        "to_json(collect_set(key))",
        "size(collect_set(key))",
        "concat_ws(', ', collect_set(string(group)))",
    ).first()
    split_points = F.sort_array(
        F.from_json(
            F.lit(split_points_json), ArrayType(sample_df.schema["key"].dataType)
        )
    )
    binary_search = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(max(split_count, 1).bit_length()))]),
        F.lit(0),
        lambda index, step: F.when(
            F.get(split_points, index + step - 1) < sort_key, index + step
        ).otherwise(index),
        lambda index: 2 * index
        + F.get(split_points, index).eqNullSafe(sort_key).cast("int"),
    )
    return (
        df.withColumn("_group", group_hash)
        .withColumn(
            "_is_cut",
            F.expr(f"_group IN ({split_groups})" if split_groups else "false"),
        )
        .withColumn("_slice", F.when(F.col("_is_cut"), binary_search).otherwise(0))
    )


def _sample_split_points(df: DataFrame, row_count: int) -> DataFrame:
    """Sample enough rows for several slices per shuffle partition, capped at ``MAX_SPLIT_POINTS``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        SPLIT_POINTS_PER_PARTITION * num_partitions,
        MAX_SPLIT_POINTS // 2,
        math.isqrt(row_count),
    )
    return df.sample(fraction=sample_size / max(row_count, 1), seed=0).limit(
        MAX_SPLIT_POINTS
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each slice, compute the totals and last sort key of the preceding slices in its group.

    Each split point adds at most three rows, so the result is small enough to broadcast at any data size.
    """
    sum_exprs = {name: f"sum({expr})" for name, expr in totals.items()}
    last_key = f"max(struct({', '.join(order_by)}))"
    slice_totals = (
        sliced_df.filter("_is_cut")
        .groupBy(*group_by, "_slice")
        .agg(*alias_expressions(**sum_exprs, _last=last_key))
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        *group_by,
        "_slice",
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ),
        F.lag("_last").over(group_window).alias("_carried_previous"),
    )
    return F.broadcast(offsets)


def exact_quantile(
    df: DataFrame, column: str, quantile: float, row_count: int
) -> float:
    """Compute the linearly interpolated quantile of a non-null double column with ``row_count`` values.

    Spark's ``percentile`` buffers every distinct value in one task. To bound memory, approximate quantiles first
    narrow the range around the result, by about 1,000x per pass, and outside values are clamped to its bounds.
    This preserves positions within the range and leaves at most ``EXACT_QUANTILE_VALUES`` values to buffer.
    """
    value = F.col(column)
    position = quantile * (row_count - 1)
    margin = 3 * QUANTILE_ERROR
    low = -math.inf
    high = math.inf
    count_below = 0
    count_in_range = row_count
    while count_in_range > EXACT_QUANTILE_VALUES:
        local_quantile = min(max((position - count_below) / count_in_range, 0.0), 1.0)
        probabilities = [
            max(local_quantile - margin, 0.0),
            min(local_quantile + margin, 1.0),
        ]
        new_low, new_high = df.filter((value > low) & (value < high)).approxQuantile(
            column, probabilities, QUANTILE_ERROR
        )
        low = new_low if probabilities[0] > 0 else low
        high = new_high if probabilities[1] < 1 else high
        count_below, count_in_range = df.agg(
            F.count_if(value <= low), F.count_if((value > low) & (value < high))
        ).first()
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return df.agg(F.percentile(clamped, quantile)).first()[0]
