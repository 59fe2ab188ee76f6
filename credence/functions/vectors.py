"""Vector helpers expressed with built-in array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_entries(values: Column) -> Column:
    """struct(size, indices, values) of an array's non-zero slots.

    NaN counts as non-zero and is kept, so expanding the entries back
    gives the original vector exactly.
    """
    size = F.size(values)
    slots = F.sequence(F.lit(0), size - 1)
    kept = F.filter(
        slots, lambda i: F.isnan(F.get(values, i)) | (F.get(values, i) != F.lit(0.0))
    )
    return F.struct(
        size.cast("int").alias("size"),
        F.when(size > 0, kept).otherwise(F.array().cast("array<int>")).cast("array<int>").alias("indices"),
        F.when(size > 0, F.transform(kept, lambda i: F.get(values, i))).otherwise(F.array().cast("array<double>")).alias("values"),
    )


def dense_from_entries(size: Column, indices: Column, values: Column) -> Column:
    """Expand (size, indices, values) back to a dense array of doubles."""
    return F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.coalesce(F.get(values, F.array_position(indices, i).cast("int") - 1), F.lit(0.0)),
    )
