"""Helpers for validating and deduplicating embeddings and converting them to matrices on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Return whether a vector is valid: not null, empty or all zeros, and with only finite components."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark orders NaN above infinity. `array_contains` catches null components: it returns null instead of false.
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ~F.array_contains(vector, F.lit(float("inf")))
    )
    return F.coalesce(is_finite & ((min_value != 0) | (max_value != 0)), F.lit(False))


def deduplicate_embeddings(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Keep the smallest (`embedding`, `columns`) per `vec_id`, dropping rows with a null id or invalid vector."""
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    min_row = F.min(F.struct("embedding", *columns)).alias("row")
    return (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(min_row)
        .select("vec_id", "row.*")
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the double-precision cosine similarity of two valid vectors of equal length."""

    def compute(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        lengths = left_vectors.value_lengths().to_numpy()
        similarities = np.empty(len(left_vectors))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            similarities[rows] = np.vecdot(
                l2_normalise(to_scaled_matrix(left_vectors.take(rows))),
                l2_normalise(to_scaled_matrix(right_vectors.take(rows))),
            )
        return pa.array(similarities)

    return F.arrow_udf(compute, "double")(left, right)


def group_by_length(
    batch: pa.RecordBatch | pa.Table, column: str = "embedding"
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Group rows by the length of a list or binary `column`, preserving row order within each group."""
    values = batch[column]
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return (batch.filter(pc.equal(lengths, length)) for length in pc.unique(lengths))
