"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding"):
    """Whether a vector is not null, not zero, and all its components are finite numbers."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows in double precision; shorter vectors are filled with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if not len(lengths):
        return np.zeros((0, 1))
    width = int(lengths.max())
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def projections(width: int, axes: int, count: int, seed: int) -> np.ndarray:
    """``count`` random sets of ``axes`` orthogonal directions, scaled to keep lengths on average."""
    rng = np.random.default_rng([seed, width])
    size = max(width, axes)
    return np.stack([np.linalg.qr(rng.normal(size=(size, size)))[0][:width, :axes] * np.sqrt(size / axes) for _ in range(count)])


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A two-dimensional array as a list column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel(), kind))


def without_repeats(vectors: DataFrame, *keys: str) -> DataFrame:
    """Equal vectors once: the columns ``keys`` and ``embedding``, the smallest ``vec_id`` as ``first``, and ``copies``."""
    return vectors.groupBy(*keys, "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
