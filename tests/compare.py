"""Table equality assertions that ignore row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``raw_dir``."""
    connection = duckdb.connect()
    for table in Path(raw_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    null_mask = [value is None for value in row]
    return null_mask, exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected and isinstance(actual, float) == isinstance(
        expected, float
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, tolerance: float = 0.0
) -> None:
    """Assert that rows match, including duplicates. Floats may differ by 1e-9 relative or ``tolerance`` absolute."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, sql: str, raw_dir: str, tolerance: float = 0.0
) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query ``sql``."""
    with connect_duckdb(raw_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} != {expected.columns}"
        assert_same_rows(result, expected.fetchall(), tolerance)
