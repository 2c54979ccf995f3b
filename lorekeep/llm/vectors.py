"""Embedding columns: which vectors can be compared, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero; false for null."""
    infinite = float("inf")
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < infinite) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_vector(table: DataFrame, name: str) -> DataFrame:
    """The column ``name`` as ``vector``: an array of floats as it is, any other as doubles."""
    kind = dict(table.dtypes)[name]
    kind = kind if kind == "array<float>" else "array<double>"
    return table.withColumn("vector", F.col(name).cast(kind))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first by their largest component, so that no square overflows."""
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
