"""DataFrame helpers for schema alignment and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select exactly ``columns``, ignoring the case of source names and adding missing columns as null strings."""
    source_columns = {column.lower(): quoted(column) for column in df.columns}
    return df.selectExpr(
        *(
            f"{source_columns.get(column, 'string(NULL)')} AS {column}"
            for column in columns
        )
    )


def with_claim_type(lines: DataFrame, claim_type: str) -> DataFrame:
    """Add a ``claim_type`` column so that lines from different care settings can be unioned."""
    return lines.withColumn("claim_type", F.lit(claim_type))
