"""Validate embedding vectors and convert them to NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class VectorShape(NamedTuple):
    """The most common dimension among a table's valid vectors, and the number of rows with that dimension."""

    dimension: int
    rows: int


def nullify_invalid_vectors(
    df: DataFrame, id_column: str, vector_column: str, dimension: int | None = None
) -> DataFrame:
    """Select ``id`` and ``vector``, replacing invalid vectors with null.

    A vector is invalid if it is all zeros, has a null or non-finite component, or does not match a given ``dimension``.
    """
    is_valid = F.forall(vector_column, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector_column, lambda x: x != 0
    )
    if dimension is not None:
        is_valid &= F.size(vector_column) == dimension
    return df.select(
        F.col(id_column).alias("id"),
        F.when(is_valid, F.col(vector_column)).alias("vector"),
    )


def infer_vector_shape(
    df: DataFrame, id_column: str, vector_column: str
) -> VectorShape:
    """Return the most common dimension (smallest on ties) and its row count, or (1, 0) if no vector is valid."""
    lengths = (
        nullify_invalid_vectors(df, id_column, vector_column)
        .filter("vector IS NOT NULL")
        .selectExpr("size(vector) AS length")
    )
    return VectorShape(
        *lengths.groupBy("length").count().orderBy(F.desc("count"), "length").first()
        or (1, 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row. Scaling by the largest component first prevents overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
