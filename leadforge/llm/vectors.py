"""Shared handling of tables with an array of numbers in each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold neither nulls nor non-finite numbers."""
    whole = F.forall(vector.cast("array<double>"), lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(whole, F.lit(False))


def of_one_size(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """``df`` with all of its vectors as long as the longest one, and that length.

    Shorter vectors are filled up with zeros. The length is at least 1.
    """
    shortest, longest = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    size = max(longest or 0, 1)
    if shortest in (None, size):
        return df, size
    zeros = F.array_repeat(F.lit(0.0), F.lit(size) - F.size(vector))
    return df.withColumn(vector, F.concat(F.col(vector).cast("array<double>"), zeros)), size


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """An Arrow list column as a matrix of doubles with one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
