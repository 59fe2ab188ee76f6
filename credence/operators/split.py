"""Repeatable splits and class checks.

A row's side depends only on a seeded hash of its id (see
``split_hash``), so splitting is one projection: no shuffle, no sampling
state, the same sides under any partitioning, and every row of one id on
the same side. Each class is split at the same ratio because the hash is
independent of the label; nothing is rebalanced or resampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import split_hash
from credence.operators.prepare import ID, LABEL, fill_null_by_key

TRAIN, TEST, VALIDATION = "train", "test", "validation"


class LabelError(ValueError):
    """The label column does not hold exactly two classes."""


def check_ratio(ratio: float) -> None:
    if not 0.0 < ratio < 1.0:
        raise ValueError(f"split ratio must lie strictly between 0 and 1, got {ratio}")


def label_classes(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct values of ``label`` with row counts; null counts as a value."""
    return df.groupBy(F.col(label)).count()


def binary_label_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n_classes, is_binary) for each column, null counted as a class.

    Every column is counted in one pass: the columns are stacked into
    (column, value) pairs, whose partial aggregation keeps the shuffle to
    the distinct pairs.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column", "p.value")
    counts = pairs.groupBy("column", "value").agg(F.lit(1).alias("one")).groupBy("column").agg(
        F.count(F.lit(1)).alias("n_classes")
    )
    return counts.select("column", "n_classes", (F.col("n_classes") == 2).alias("is_binary"))


def require_binary(df: DataFrame, label: str = LABEL) -> list:
    """Fail clearly unless ``label`` has exactly two classes; return them sorted.

    Only up to three class counts reach the driver.
    """
    rows = label_classes(df, label).limit(3).collect()
    values = [r[label] for r in rows]
    if len(values) != 2:
        raise LabelError(f"column {label!r} must hold exactly two classes, found {len(values)}: {values[:3]}")
    if any(v is None for v in values):
        raise LabelError(f"column {label!r} has a null class; labels must be non-null")
    return sorted(values)


def class_roles(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, count, role): 'minority' for the smaller count, else 'majority'.

    On equal counts the smaller label is the minority, so both classes
    always keep their own role. Runs over the two-row class count.
    """
    counts = label_classes(df, label)
    # The class-count table has one row per class, so one window over it is tiny.
    smallest = F.min(F.struct(F.col("count"), F.col(label))).over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col(label),
        F.col("count"),
        F.when(F.col(label) == smallest[label], F.lit("minority")).otherwise(F.lit("majority")).alias("role"),
    )


def random_split(df: DataFrame, key: str = ID, seed: int = 42, ratio: float = 0.8, side: str = "side") -> DataFrame:
    """Add ``u`` and ``side``: 'train' when u(seed) < ratio, else 'test'."""
    check_ratio(ratio)
    return df.withColumn("u", split_hash(key, seed)).withColumn(
        side, F.when(F.col("u") < F.lit(float(ratio)), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def stratified_split(
    df: DataFrame, label: str = LABEL, key: str = ID, seed: int = 42, ratio: float = 0.8
) -> DataFrame:
    """Check for two classes, then split every class at the same ratio."""
    require_binary(df, label)
    return random_split(df, key, seed, ratio).drop("u")


def stratified_counts(split: DataFrame, label: str = LABEL, side: str = "side") -> DataFrame:
    """(label, side, count, share): share is the count over that label's rows."""
    counts = split.groupBy(label, side).count()
    total = F.sum("count").over(Window.partitionBy(label))
    return counts.select(label, side, "count", (F.col("count") / total).cast("double").alias("share"))


def pinned_split(
    prepared: DataFrame,
    pins: DataFrame,
    key: str = ID,
    seed: int = 42,
    ratio: float = 0.8,
    label: str = LABEL,
    check_classes: bool = True,
) -> DataFrame:
    """Split prepared rows, forcing pinned ids into test with nulls marked.

    Pinned ids go to test whatever their hash, so they are never trained
    on, and a null in a pin's column takes its marker, which exercises the
    unseen-value path. A pin with no prepared row adds nothing.
    """
    check_ratio(ratio)
    if check_classes:
        require_binary(prepared, label)
    filled = fill_null_by_key(prepared, pins, key, keep_flag="_pinned")
    side = (
        F.when(F.col("_pinned"), F.lit(TEST))
        .when(split_hash(key, seed) < F.lit(float(ratio)), F.lit(TRAIN))
        .otherwise(F.lit(TEST))
    )
    return filled.withColumn("side", side).drop("_pinned")


def nested_split(
    split: DataFrame, key: str = ID, seed: int = 43, ratio: float = 0.8, side: str = "side", out: str = "split"
) -> DataFrame:
    """Split the train side again: 'validation' when u(seed) >= ratio.

    Test rows stay test, so train, validation and test are disjoint. The
    seed must differ from the outer split's, or validation would be empty.
    """
    check_ratio(ratio)
    inner = F.when(split_hash(key, seed) < F.lit(float(ratio)), F.lit(TRAIN)).otherwise(F.lit(VALIDATION))
    return split.withColumn(out, F.when(F.col(side) == F.lit(TRAIN), inner).otherwise(F.lit(TEST)))


def class_distribution(split: DataFrame, label: str = LABEL, side: str = "side") -> DataFrame:
    """(scope, label, count) for scope 'all' and for each side, in one pass."""
    per_side = split.groupBy(F.col(side).alias("scope"), F.col(label)).count()
    overall = per_side.groupBy(F.col(label)).agg(F.sum("count").alias("count")).select(
        F.lit("all").alias("scope"), F.col(label), F.col("count")
    )
    return per_side.unionByName(overall)
