"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.columns import ranking_order, alias_expressions
from claimforge.workspace import materialize, materialize_with_count

BROADCAST_ROWS_CONFIG_KEY = "spark.claimforge.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

MAX_HOT_KEYS = 1_000
NUM_SALTS = 512
ROWS_PER_SALT = 16

# Each hot key of a many-to-many join is salted into a grid with about this many rows per side in each cell.
CELL_ROWS = 256
SALT_GRID_SIZE = 256


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is within the broadcast threshold."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_CONFIG_KEY, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``table`` if ``row_count`` is within the broadcast threshold."""
    return (
        F.broadcast(table) if fits_broadcast(table.sparkSession, row_count) else table
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key; ``how`` is ``left`` or ``inner``.

    The lookup is materialized and counted first, unless the caller has done so and passes ``lookup_size``, which
    should count a wide row as several rows. Small lookups are broadcast; large ones use :func:`salted_join`.
    """
    if lookup_size is None:
        lookup, lookup_size = materialize_with_count(lookup)
    if fits_broadcast(rows.sparkSession, lookup_size):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting hot keys to distribute them across tasks.

    Every unsalted key accounts for less than 0.1% of the rows. Rows with a null join key never match
    and are also salted.

    Args:
        size: A column of ``lookup`` with the precomputed row count per key. If omitted, ``rows`` is scanned twice.
    """
    on = list(on)
    key_counts = (
        lookup.selectExpr(*on, f"{size} AS count") if size else rows.groupBy(on).count()
    )
    hot_keys = (
        key_counts.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(ranking_order("count", *on))
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = hot_keys.selectExpr(
        *on, f"least(ceil(count / {ROWS_PER_SALT}), {NUM_SALTS}) AS _salts"
    )
    salt_counts = F.broadcast(materialize(salt_counts))
    has_null_key = " OR ".join(f"{column} IS NULL" for column in on)
    # Salt with a row hash rather than a random number so that partitioning is deterministic across task retries.
    salt = F.expr(
        f"pmod(xxhash64(*), IF({has_null_key}, {NUM_SALTS}, coalesce(_salts, 1)))"
    )
    exploded_salts = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted_rows = (
        rows.join(salt_counts, on, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_lookup = (
        lookup.join(salt_counts, on, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting the keys with the most output rows. Scans both sides twice.

    Spark detects join skew from input size, so it misses keys where few input rows produce many pairs. Each side
    of a hot key is salted along one axis of a grid and replicated along the other, giving each cell its own join key.
    """
    on = list(on)
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    key_counts = tagged_keys.groupBy(on).agg(
        *alias_expressions(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
    )
    hot_keys = key_counts.withColumn("pairs", F.expr("double(lefts) * rights")).filter(
        f"pairs > {CELL_ROWS**2}"
    )
    axis_sizes = (
        f"least(ceil({side} / {CELL_ROWS}), {SALT_GRID_SIZE}) AS _{side}"
        for side in ("lefts", "rights")
    )
    grid_sizes = F.broadcast(
        hot_keys.orderBy(ranking_order("pairs", *on))
        .limit(MAX_HOT_KEYS)
        .selectExpr(*on, *axis_sizes)
    )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salted_df = df.join(grid_sizes, on, "left").withColumn(
            salt_axis, F.expr(f"pmod(xxhash64(*), coalesce({salt_axis}, 1))")
        )
        return salted_df.withColumn(
            replica_axis,
            F.expr(f"explode(sequence(0L, coalesce({replica_axis}, 1) - 1))"),
        )

    salt_columns = ["_lefts", "_rights"]
    return (
        salt_and_replicate(left, *salt_columns)
        .join(salt_and_replicate(right, *reversed(salt_columns)), [*on, *salt_columns])
        .drop(*salt_columns)
    )
