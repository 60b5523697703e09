"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A corpus is too large to index in one task, so ``segments`` splits it such that identical windows share an anchor
(minimizer). Initially only hashes are shuffled. An anchor that occurs once cannot have a match, and identical
segments are deduplicated before indexing. The remaining segments are fetched and partitioned by anchor into shards.
``run_index`` indexes each shard and streams its matching statistics, and the long matches are merged into spans.

The boundaries of a passage shared by much of the corpus would overflow a shard. Segments with such skewed anchors
are split again with longer anchors, up to the full window, so the result is exact regardless of skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import union_by_name
from claimforge.llm.rows import document_key, let_bind, unpack_row, pack_row
from claimforge.llm.segments import SEGMENT_WINDOWS, cut_segments, match_segments
from claimforge.operators.joins import salted_join
from claimforge.workspace import materialize_as_parquet

MIN_BYTES = 400
MAX_WINDOW_BYTES = 1 << 16
ANCHOR_BYTES = 1 << 20


def annotate_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` to every document.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including overlapping ones, and matches never cross documents.
    ``removed_spans`` lists the ``start`` and ``end`` of each maximal removed range. ``kept_bytes`` holds the
    remaining bytes, and ``kept_text`` is the same content without characters split by a span boundary.

    Null text is treated as empty, and texts are never truncated. Ids may be null or non-unique; duplicate rows
    match each other. Existing columns with the output names are replaced, and empty input returns no rows.

    Args:
        anchor_bytes: Maximum bytes per anchor in a single index. Does not affect the result.
    """
    annotated = _mark_repeats(docs, min_bytes, id_column, text, anchor_bytes)
    return unpack_row(annotated, "removed_spans", "kept_bytes", "kept_text")


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    length: str = "",
) -> DataFrame:
    """Replace each text with ``kept_text`` from :func:`annotate_repeated_spans`, dropping documents left blank.

    Documents without repeated spans, including null and empty ones, are unchanged. For the others, the column
    named by ``length``, if given, is updated to the new character count.
    """
    row = F.col("row").withField(text, F.col("kept_text"))
    has_repeats = F.size("removed_spans") > 0
    if length:
        row = row.withField(
            length, F.char_length("kept_text").cast(docs.schema[length].dataType)
        )
    annotated = _mark_repeats(docs, min_bytes, id_column, text, ANCHOR_BYTES).filter(
        ~has_repeats | F.col("kept_text").rlike(r"\S")
    )
    return unpack_row(
        annotated.withColumn("row", F.when(has_repeats, row).otherwise(F.col("row")))
    )


def _mark_repeats(
    docs: DataFrame, min_bytes: int, id_column: str, text: str, anchor_bytes: int
) -> DataFrame:
    if not 2 <= min_bytes <= MAX_WINDOW_BYTES or anchor_bytes > ANCHOR_BYTES:
        raise ValueError(
            f"min_bytes must be from 2 to {MAX_WINDOW_BYTES}, and anchor_bytes at most {ANCHOR_BYTES}."
        )
    keyed_docs = docs.select(pack_row(docs), document_key(id_column, text))
    text_bytes = F.coalesce(F.col("row")[text], F.lit("")).cast("binary")
    chunks = keyed_docs.select(
        "key", F.lit(0).cast("long").alias("base"), text_bytes.alias("data")
    )
    spans = _merge_ranges(_find_repeated_ranges(chunks, min_bytes, anchor_bytes))
    with_spans = keyed_docs.join(spans, "key", "left").withColumn(
        "removed_spans", F.coalesce("spans", F.array())
    )
    with_fragments = with_spans.withColumn(
        "rests", _slices_outside_spans(text_bytes, F.col("removed_spans"))
    )
    return with_fragments.withColumns(
        {
            "kept_bytes": F.array_join("rests", "").cast("binary"),
            "kept_text": F.array_join(F.transform("rests", _repair_utf8), ""),
        }
    )


def _find_repeated_ranges(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return overlapping ``(key, start, end)`` ranges covering repeated windows. ``base`` is a chunk's byte offset."""
    skew_threshold = max(anchor_bytes // (window + SEGMENT_WINDOWS), 2)
    ranges = []

    def match_partition(batches):
        return match_segments(batches, window)

    for choices in sorted({1 + 2 * window // 3, 1 + window // 25, 1}, reverse=True):
        variants = _find_segment_variants(chunks, window, choices, skew_threshold)
        duplicates = variants.filter("copies > 1").selectExpr(
            "length", "inline(places)"
        )
        ranges.append(
            duplicates.selectExpr(
                "key", "base + start AS start", "base + start + length AS end"
            )
        )

        candidates = _fetch_variant_pieces(variants.filter("copies < size"), chunks)
        is_skewed = (F.col("size") > skew_threshold) & (choices > 1)
        shards = (
            candidates.filter(~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        ranges.append(
            shards.mapInArrow(match_partition, "key binary, start long, end long")
        )
        chunks = candidates.filter(is_skewed).select("key", "base", "data")
        if chunks.isEmpty():
            break
    return union_by_name(ranges)


def _find_segment_variants(
    chunks: DataFrame, window: int, choices: int, skew_threshold: int
) -> DataFrame:
    """Return the distinct segments of repeated anchors, with their counts (``copies``) and locations (``places``).

    ``size`` is the anchor's segment count, with segments that may match themselves counted twice. A segment with
    more than ``skew_threshold`` copies is salted across multiple rows.
    """

    def segment_partition(batches):
        return cut_segments(batches, window, choices)

    schema = "key binary, base long, start long, length long, anchor long, digest binary, is_periodic boolean"
    segments = materialize_as_parquet(chunks.mapInArrow(segment_partition, schema))
    anchor_sizes = segments.groupBy("anchor").agg(
        *alias_expressions(size="sum(IF(is_periodic, 2, 1))")
    )
    repeated_anchors = materialize_as_parquet(anchor_sizes.filter("size > 1"))
    salt = F.expr(
        f"pmod(xxhash64(key, base + start), ceil(size / {skew_threshold})) AS part"
    )
    return materialize_as_parquet(
        salted_join(segments, repeated_anchors, ["anchor"], size="size")
        .groupBy("anchor", "digest", salt, "size", "length")
        .agg(
            *alias_expressions(
                copies="count(*)", places="collect_set(struct(key, base, start))"
            )
        )
    )


def _fetch_variant_pieces(variants: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each variant's bytes as a new chunk, using one representative location for known duplicates."""
    representatives = variants.groupBy(
        "anchor", "digest", F.expr("IF(copies = 1, part, -1)"), "size", "length"
    ).agg(F.min(F.array_min("places")).alias("place"))
    slices_by_chunk = representatives.groupBy("place.key", "place.base").agg(
        F.collect_list(F.struct("anchor", "size", "place.start", "length")).alias(
            "wanted"
        )
    )
    slice_expr = (
        "inline(transform(wanted, it -> struct(it.anchor, it.size, base + it.start AS base, "
        "substring(data, int(it.start) + 1, int(it.length)) AS data)))"
    )
    joined = slices_by_chunk.join(chunks, ["key", "base"]).dropDuplicates(
        ["key", "base"]
    )
    return materialize_as_parquet(joined.selectExpr("key", slice_expr))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges into a sorted ``spans`` array per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    span_id = F.count_if("opens").over(window_spec).alias("number")
    spans = (
        flagged.select("*", span_id)
        .groupBy("key", "number")
        .agg(*alias_expressions(start="min(start)", end="max(end)"))
    )
    return materialize_as_parquet(
        spans.groupBy("key").agg(
            *alias_expressions(spans="sort_array(collect_list(struct(start, end)))")
        )
    )


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the slices of ``data`` outside the spans, as strings that may contain invalid UTF-8."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.octet_length(data).cast("long"))
    return let_bind(
        data,
        lambda value: F.zip_with(
            starts,
            ends,
            lambda start, end: value.substr(start + 1, end - start).cast("string"),
        ),
    )


def _repair_utf8(fragment: Column) -> Column:
    return F.when(F.is_valid_utf8(fragment), fragment).otherwise(
        F.btrim(F.make_valid_utf8(fragment), F.lit("�"))
    )
