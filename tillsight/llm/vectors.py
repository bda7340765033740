"""Embedding columns as matrices, and which vectors take part in a comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The columns ``id`` and ``vector`` (as double) of the rows whose vectors take part."""
    vector = F.col(vector_column).cast("array<double>")
    return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(usable(F.col("vector")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
