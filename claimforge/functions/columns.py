"""Column helpers for quoting, aliasing, sorting and joining."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark substitutes ${...} anywhere in SQL text, even inside quotes, with a config value or environment variable.
SQL_VARIABLE_PREFIX = "${"


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier. Names from file headers may contain dots or backticks."""
    if SQL_VARIABLE_PREFIX in name:
        raise ValueError(
            f"A column name must not contain {SQL_VARIABLE_PREFIX!r}: {name!r}"
        )
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then the tie-breakers ascending, with nulls last."""
    return [F.desc_nulls_last(measure), *ascending(*tie_breakers)]


def hash_prefixed_key(*key_columns: str) -> list[Column | str]:
    """Prepend a ``key_hash`` column to the grouping key to speed up sort-based aggregation.

    Spark uses sort-based aggregation for the maximum of a string column, for example. The sort is fast only
    when the first eight bytes of the first column differ, and IDs share longer prefixes than that.
    """
    return [F.expr(f"hash({', '.join(key_columns)}) AS key_hash"), *key_columns]


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on ``join_keys`` between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{column} <=> {right_alias}.{column}" for column in join_keys
        )
    )
