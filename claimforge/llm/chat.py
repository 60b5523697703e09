r"""Format conversations as training text using only native Spark expressions.

Each message is ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Consecutive turns with the same role are
merged into one message, separated by ``<part>``. Control tokens in roles and texts are escaped by inserting a
backslash after the ``<``, even if backslashes are already there. This prevents content from injecting a turn and
allows the original turns to be parsed back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.rows import let_bind

OPEN = "<turn>"
BODY = "<text>"
PART = "<part>"
CLOSE = "</turn>\n"
CONTROL_TOKEN_PATTERN = "(?:turn|text|part|/turn)>"


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int | None = None,
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, ``section``, ``text``, ``n_messages`` and ``loss_spans``.

    ``loss_spans`` holds the ``start`` and ``end`` of each text from ``loss_roles``, excluding control tokens.
    Like BPE token offsets, these are UTF-8 byte offsets into ``text``.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Texts are never
    truncated, extra columns are ignored, and empty input produces empty output.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``role`` and ``text``.
        section_turns: Size of the turn number range in each output row. Use it to distribute a conversation
            that is too long for a single value across tasks. If omitted, ``section`` is 0.
    """
    section = (
        F.lit(0) if section_turns is None else F.floor(F.col("turn") / section_turns)
    )
    normalized_turns = turns.select(
        "conv_id",
        section.cast("long").alias("section"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    # The windows and both aggregations share one shuffle, and the cost is linear in conversation length.
    messages = (
        _add_turn_offsets(normalized_turns)
        .groupBy("conv_id", "section", "message", "role")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "text"))).alias(
                "parts"
            )
        )
    )
    message_text = F.concat(
        _format_turn_header(F.col("role")),
        F.array_join("parts.text", PART),
        F.lit(CLOSE),
    )
    spans = F.transform("parts", lambda part: part.dropFields("text"))
    loss_spans = F.when(F.col("role").isin(*loss_roles), spans).otherwise(F.array())
    message = F.struct(
        "message", message_text.alias("text"), loss_spans.alias("loss_spans")
    )
    return (
        messages.groupBy("conv_id", "section")
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            "section",
            F.array_join("messages.text", "").alias("text"),
            F.size("messages").alias("n_messages"),
            F.flatten("messages.loss_spans").alias("loss_spans"),
        )
    )


def _add_turn_offsets(turns: DataFrame) -> DataFrame:
    """Escape each text and add its ``message`` number and its ``start`` and ``end`` byte offsets in the output."""
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_boundaries = turns.withColumns(
        {"opens": ~F.lag("role").over(turn_window).eqNullSafe(F.col("role"))}
    )
    with_boundaries = with_boundaries.withColumn("escaped", escape(F.col("text")))
    prefix_length = F.when(
        F.col("opens"), len(CLOSE) + F.octet_length(_format_turn_header(F.col("role")))
    ).otherwise(len(PART))
    with_offsets = with_boundaries.select(
        "conv_id",
        "section",
        "role",
        "escaped",
        F.count_if("opens").over(cumulative_window).alias("message"),
        (
            F.sum(prefix_length + F.octet_length("escaped")).over(cumulative_window)
            - len(CLOSE)
        ).alias("end"),
    )
    return with_offsets.withColumn(
        "start", F.col("end") - F.octet_length("escaped")
    ).withColumnRenamed("escaped", "text")


def _format_turn_header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), escape(role), F.lit(BODY))


def escape(text: Column) -> Column:
    """Escape all control tokens in ``text``."""
    return F.regexp_replace(text, rf"<(?=\\*+{CONTROL_TOKEN_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by :func:`escape`."""
    return F.regexp_replace(text, rf"<\\(?=\\*+{CONTROL_TOKEN_PATTERN})", "<")


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each original, unmerged turn."""

    def parse_message(message: Column) -> Column:
        return let_bind(
            F.split(message, f"{BODY}|{PART}"),
            lambda fields: F.transform(
                F.slice(fields, 2, F.size(fields)),
                lambda text: F.struct(
                    unescape(fields[0]).alias("role"), unescape(text).alias("text")
                ),
            ),
        )

    return F.flatten(
        F.transform(
            F.regexp_extract_all(formatted_text, F.lit(f"(?s){OPEN}(.*?){CLOSE}")),
            parse_message,
        )
    )


def extract_loss_texts(formatted_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return let_bind(
        formatted_text.cast("binary"),
        lambda data: F.transform(
            loss_spans,
            lambda span: unescape(
                data.substr(span.start + 1, span.end - span.start).cast("string")
            ),
        ),
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and checksums for reconciliation with the source."""
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "n_messages",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
