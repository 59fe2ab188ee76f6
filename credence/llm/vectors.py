"""Embeddings as whole numbers, so that sums of their products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components of this size or more do not fit the 32-bit numbers used here.
COMPONENT_LIMIT = 2.0**31


def scaled_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as 32-bit numbers.

    Null where the vector is null or holds a component that is null, not
    finite or beyond 32 bits when scaled.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < COMPONENT_LIMIT, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def scaled_vectors(df: DataFrame, scale: int, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """``id, v`` and the columns ``more`` of the rows with a usable vector.

    Vectors of another length than most have lack components; they are left out.
    """
    rows = df.select(F.col(id_col).alias("id"), scaled_components(F.col(vector_col), scale).alias("v"), *more).where("v is not null")
    length = rows.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    return rows.where(F.size("v") == F.lit(length))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list array of equally long vectors as a matrix with one row for each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(np.int64)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers without rounding; doubles are used where they hold every sum."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    most = int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1]
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    if most < 1 << 63:
        return a @ b
    return a.astype(object) @ b.astype(object)
