"""Joins that stay balanced when a few keys hold a large share of rows.

A shuffled join sends every row of one key to one task, so a key holding
a third of the rows makes one task do a third of the work. Here the
heaviest keys are found first (a per-key count with map-side partial
aggregation); their rows join through a broadcast of the other side's
matching rows, and all other keys take the ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.session import row_count_at_most

# A key is hot when it holds more than 1 / MAX_HOT_KEYS of the rows, so
# there are never more than MAX_HOT_KEYS hot keys.
MAX_HOT_KEYS = 1000


def hot_keys(df: DataFrame, key: str, max_keys: int = MAX_HOT_KEYS) -> list:
    """Keys holding more than 1 / ``max_keys`` of the rows (at most ``max_keys`` values).

    One aggregation finds the total and the largest per-key count; only
    when some key is hot does a second one list the hot keys.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total, largest = counts.agg(F.sum("n"), F.max("n")).first()
    if not largest or largest <= total / max_keys:
        return []
    return [r[0] for r in counts.where(F.col("n") > F.lit(total / max_keys)).collect()]


def skew_safe_join(
    big: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
    max_keys: int = MAX_HOT_KEYS,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """``big.join(other, key, how)`` with hot keys of ``big`` joined by broadcast.

    ``hot`` may name the hot keys (else they are counted on ``big``). The
    rows of ``other`` for hot keys are broadcast only when there are at
    most ``max_broadcast_rows`` of them; otherwise the plain join runs.
    ``how`` is 'inner' or 'left' (rows of ``big`` are kept).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(big, key, max_keys) if hot is None else list(hot)
    if not hot:
        return big.join(other, key, how)
    is_hot = F.col(key).isin(hot)
    other_hot = other.where(is_hot)
    if not row_count_at_most(other_hot, max_broadcast_rows):
        return big.join(other, key, how)
    hot_rows = big.where(is_hot).join(F.broadcast(other_hot), key, how)
    cold_rows = big.where(~is_hot | F.col(key).isNull()).join(other.where(~is_hot), key, how)
    return hot_rows.unionByName(cold_rows)
