"""Embeddings as whole numbers, so that sums and products over them are exact on any number of machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, *others: Column) -> DataFrame:
    """The columns ``others`` and ``x``, the floor of ``SCALE`` times every entry of ``embedding``.

    Rows whose vector is null or holds a null, a NaN or an infinity are left out.
    """
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    entries = F.col("embedding").cast("array<double>")
    return vectors.where(F.coalesce(F.forall(entries, finite), F.lit(False))).select(
        *others, F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix with a row for each list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def exact_type(bound: int, fast: type = np.int64, bits: int = 62) -> type:
    """``fast`` if it holds whole numbers up to ``bound`` exactly, else Python's own integers."""
    return fast if bound < 2**bits else object
