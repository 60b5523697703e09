"""Column expressions for passing input rows through an operator without column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import quoted


def pack_row(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a ``row`` struct so they cannot collide with an operator's internal columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(packed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of ``row`` followed by ``extra_columns``, which replace fields of the same name."""
    field_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_columns
    )


def row_hash() -> Column:
    """Hash all fields of ``row``, regardless of their data types."""
    return F.xxhash64(F.col("row").cast("string"))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a 16-byte surrogate ``key`` from id and text. Only duplicates share a key, even with null or reused ids."""
    key_json = F.to_json(
        F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    )
    return F.unhex(F.md5(key_json)).alias("key")


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each element of an array."""
    return F.transform(F.array(value), body)[0]
