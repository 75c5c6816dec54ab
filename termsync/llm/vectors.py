"""Embedding columns read alike by all operators on vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and holds neither NULL, NaN nor infinity."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(sound, F.lit(False))


def dimensions(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector, 0 without any."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def padded(vector: str, n: int) -> Column:
    """The vector with zeros up to ``n`` entries, so that vectors of unequal length can be compared."""
    return F.concat(F.col(vector), F.array_repeat(F.lit(0), F.lit(n) - F.size(vector)))


def matrix(column: pa.Array, n: int) -> np.ndarray:
    """The rows of a list column without NULLs, each of ``n`` entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), n)
