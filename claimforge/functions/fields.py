"""Shared parsing helpers for delivered pipe-delimited lines. Fields are never quoted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimforge.functions.text import BYTE_ORDER_MARK, as_text


def split_fields(line: str) -> str:
    """Return an SQL expression that splits a line on the pipe delimiter."""
    return rf"split({line}, r'\|')"


def parse_header_names(line: str) -> str:
    """Parse a header into trimmed lowercase names, stripping the BOM and sanitizing SQL variable prefixes."""
    normalized_name = f"lower(trim(trim(LEADING '{BYTE_ORDER_MARK}' FROM name)))"
    return f"transform({split_fields(line)}, name -> replace({normalized_name}, '$' || '{{', '$_{{'))"


def has_text(line: str) -> str:
    """Return an SQL predicate for lines that contain a non-space character."""
    return f"trim({line}) <> ''"


def has_extra_fields(line: str, field_count: str | int) -> str:
    """Match lines with over ``field_count`` fields, such as concatenated records. All their fields are unreliable."""
    return f"octet_length({line}) - octet_length(replace({line}, '|')) >= {field_count}"


def extract_fields(
    lines: DataFrame, passthrough_columns: Sequence[str], positions: Sequence[str | int]
) -> DataFrame:
    """Select ``passthrough_columns`` and the ``line_text`` field at each position; missing values become null."""
    indices = range(len(positions))
    return (
        lines.selectExpr("*", f"{split_fields('line_text')} AS fields")
        .selectExpr(
            *passthrough_columns,
            *(f"get(fields, {positions[i]}) AS field_{i}" for i in indices),
        )
        .selectExpr(
            *passthrough_columns,
            *(f"{as_text(f'field_{i}')} AS field_{i}" for i in indices),
        )
    )
