"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of a greater size count as this, so that sums of squares stay exact.
LARGEST = 1 << 14


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def common_width(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector, 0 without any."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def to_grid(vectors: pd.Series, scale: int, width: int) -> np.ndarray:
    """``floor(scale * component)`` of each vector, as rows of ``width`` integers. Shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return np.floor(scale * np.clip(rows, -LARGEST, LARGEST)).astype(np.int64)
