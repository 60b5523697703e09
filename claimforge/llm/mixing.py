"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks. For a source with weight w, block k (zero-based) is
released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot is assigned to the released block with
the earliest deadline, so every prefix of the mixture is less than one block from each source's target (Baruah,
Cohen, Plaxton and Varvel, "Proportionate progress", 1996). With integer weights the schedule is periodic, so only
one period is precomputed and each document's slot is derived from it independently.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.llm.draws import add_random_keys
from claimforge.llm.rows import row_hash, unpack_row

PERIOD = 20_000
BLOCK_ROWS = 4
SLICE_ROWS = 64
MAX_SLICES = 1 << 16

Source = str | None


def count_docs_by_source(
    docs: DataFrame, source: str = "source", period: int = PERIOD
) -> dict[Source, int]:
    """Count documents per source, treating null as a source. Raises if there are more than ``period`` sources."""
    sizes = dict(
        docs.groupBy(F.col(source).cast("string")).count().limit(period + 1).collect()
    )
    if len(sizes) > period:
        raise ValueError(
            f"{source} has more than {period} values. Group them or lengthen the period."
        )
    return sizes


def compute_temperature_weights(
    sizes: Mapping[Source, int], temperature: float = 2.0
) -> dict[Source, float]:
    """Compute temperature sampling weights.

    At temperature 1, weights are proportional to source size. Higher temperatures move them toward uniform, which
    upsamples small sources.
    """
    return {name: size ** (1 / temperature) for name, size in sizes.items()}


def compute_capped_weights(sizes: Mapping[Source, int]) -> dict[Source, int]:
    """Return document counts capped at the average source size, so no source needs to be repeated."""
    average = -(-sum(sizes.values()) // max(len(sizes), 1))
    return {name: min(size, average) for name, size in sizes.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_rows: int,
    *,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    max_epochs: int | None = None,
    block_rows: int = BLOCK_ROWS,
    period: int = PERIOD,
    seed: int = 0,
) -> DataFrame:
    """Return the first ``total_rows`` documents of the mixture. Sort by ``position`` to read them in order.

    Also adds the document's ``epoch``, its source's ``weight``, its ``block`` within the source, and that block's
    ``release``, ``deadline`` and ``slot``. Existing columns with those names are replaced, and all others are
    passed through without being inspected.

    An exhausted source starts its next epoch. Sources without a positive weight or without documents are excluded;
    use None to refer to the null source. Rows with duplicate or null keys each get their own position. Empty input
    returns an empty DataFrame.

    Args:
        weights: Relative target weights, rounded to whole slots per period with at least one slot per source.
        keys: Columns whose seeded hash determines the document order within a source.
        max_epochs: Maximum number of passes over a source. Its remaining positions are then left empty.
    """
    if block_rows < 1 or (max_epochs is not None and max_epochs < 1):
        raise ValueError("block_rows and max_epochs must be positive.")
    spark = docs.sparkSession
    sizes = count_docs_by_source(docs, source, period)
    names = sorted(
        (name for name in sizes if weights.get(name, 0) > 0),
        key=lambda name: (name is None, name),
    )
    quotas = allocate_slots([weights[name] for name in names], period)
    # Both lookup tables have at most one row per slot of the period, so they are small enough to broadcast.
    source_rows = [
        (name, source_id, sizes[name], quotas[source_id])
        for source_id, name in enumerate(names)
    ]
    sources = _create_broadcast_df(
        spark, source_rows, name="string", number="int64", size="int64", quota="int64"
    )
    slot_rows = [
        (source_id, turn, phase)
        for phase, (source_id, turn) in enumerate(
            schedule_earliest_deadline_first(quotas)
        )
    ]
    schedule = _create_broadcast_df(
        spark, slot_rows, number="int64", turn="int64", phase="int64"
    )

    packed = add_random_keys(docs, keys, seed).withColumn(
        "source", F.col(f"row.{source}").cast("string")
    )
    ranked = _rank_in_source(packed.join(sources, F.expr("source <=> name")))

    num_slots = -(-total_rows // block_rows)
    released_rows = f"({num_slots} * quota + {period - 1}) div {period} * {block_rows}"
    last_epoch = F.expr(f"({released_rows} - 1 - rank) div size")
    if max_epochs is not None:
        last_epoch = F.least(last_epoch, F.lit(max_epochs - 1))
    sampled = (
        ranked.filter(f"rank < {released_rows}")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last_epoch)))
        .withColumn("index", F.expr("epoch * size + rank"))
        .withColumn("block", F.expr(f"index div {block_rows}"))
        .withColumn("turn", F.expr("block % quota"))
    )
    scheduled = (
        sampled.join(schedule, ["number", "turn"])
        .withColumn("cycle", F.expr(f"block div quota * {period}"))
        .withColumns(
            {
                "weight": F.expr(f"quota / {period}"),
                "release": F.expr(f"cycle + turn * {period} div quota"),
                "deadline": F.expr(
                    f"cycle + ((turn + 1) * {period} + quota - 1) div quota"
                ),
                "slot": F.expr("cycle + phase"),
                "position": F.expr(
                    f"(cycle + phase) * {block_rows} + index % {block_rows}"
                ),
            }
        )
        .filter(F.col("position") < total_rows)
    )
    return unpack_row(
        scheduled, "position", "epoch", "weight", "block", "release", "deadline", "slot"
    )


def _rank_in_source(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each source without sorting a whole source in a single task.

    Each source is hash-partitioned into slices, and each slice's ranks are offset by the cumulative row count of
    the preceding slices.
    """
    sliced = df.withColumn(
        "slice", F.expr(f"pmod(draw, least(size div {SLICE_ROWS} + 1, {MAX_SLICES}))")
    )
    running_total = F.sum("count").over(Window.partitionBy("number").orderBy("slice"))
    offsets = (
        sliced.groupBy("number", "slice")
        .count()
        .withColumn("start", running_total - F.col("count"))
    )
    slice_window = Window.partitionBy("number", "slice").orderBy("draw", row_hash())
    rank = F.col("start") + F.row_number().over(slice_window) - 1
    return sliced.join(offsets, ["number", "slice"]).withColumn("rank", rank)


def allocate_slots(weights: Sequence[float], period: int) -> list[int]:
    """Return slot counts proportional to the positive ``weights``, each at least 1 and summing to ``period``."""
    total = sum(map(Fraction, weights))
    targets = [Fraction(weight) * period / total for weight in weights]
    quotas = [max(int(target), 1) for target in targets]
    while quotas and (remainder := period - sum(quotas)):
        step = 1 if remainder > 0 else -1
        adjustable = [index for index, quota in enumerate(quotas) if quota + step > 0]
        for index in sorted(
            adjustable, key=lambda index: step * (quotas[index] - targets[index])
        )[: abs(remainder)]:
            quotas[index] += step
    return quotas


def schedule_earliest_deadline_first(
    quotas: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(source_id, turn)`` for each slot in one period.

    ``turn`` is the number of slots previously assigned to that source. Ties go to the lowest source id.
    """
    period = sum(quotas)
    waiting = [(0, source_id, 0) for source_id in range(len(quotas))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source_id, turn = heapq.heappop(waiting)
            heapq.heappush(
                released,
                (-(-(turn + 1) * period // quotas[source_id]), source_id, turn),
            )
        _, source_id, turn = heapq.heappop(released)
        heapq.heappush(
            waiting, ((turn + 1) * period // quotas[source_id], source_id, turn + 1)
        )
        yield source_id, turn


def _create_broadcast_df(
    spark: SparkSession, rows: Sequence[tuple], **column_types: str
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return F.broadcast(spark.createDataFrame(table))
