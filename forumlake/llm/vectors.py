"""Vectors of a table as integer matrices, shared by the jobs that compare them exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**27  # of a scaled component: sums over 256 squared differences still fit 64 bits


def of_one_length(rows: DataFrame, *order: Column) -> tuple[DataFrame, int]:
    """Rows whose ``vector`` is as long as that of the first one in ``order``, and that length; 0 without rows."""
    first = rows.orderBy(*order, "vector").limit(1).select(F.size("vector")).head()
    size = first[0] if first else 0
    return rows.where(F.size("vector") == size), size


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither null nor NaN nor an infinite number."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), number), F.lit(False))


def scaled(vectors: pa.ListArray | pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as a 64-bit integer, one row for each vector of ``size`` numbers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)
    floors = np.floor(scale * numbers)
    if floors.size and np.abs(floors).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST / scale:g}, the most whose products are exact")
    return floors.astype(np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """Integers in the narrowest width that holds them all; the first byte is that width."""
    most = int(np.abs(numbers).max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if most < 1 << (8 * w - 1))
    return bytes([width]) + numbers.astype(f"<i{width}").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The flat integers of :func:`packed`, 64 bits wide."""
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64)
