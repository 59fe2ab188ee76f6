"""Measure how far a column's values have moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.operators.ranking import running_totals
from credence.session import materialize, run_folder


def _value_counts(df: DataFrame, fields: Sequence[str], kind: str, *by: str) -> DataFrame:
    """(by..., field, value, n): how many rows hold each value of each field."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast(kind).alias("value")) for c in fields])
    return df.select(*by, F.explode(pairs).alias("p")).groupBy(*by, "p.field", "p.value").agg(F.count(F.lit(1)).alias("n"))


def category_distances(history: DataFrame, new: DataFrame, fields: Sequence[str], by: str) -> DataFrame:
    """(by, field, rows, distance): total variation distance of each group of ``new`` from ``history``.

    Half the sum of the differences between each value's two shares of rows.
    Null is a value. Values that the group lacks are taken together: what the
    history has of them is the rest after the group's own values.
    """
    old = _value_counts(history, fields, "string")
    sizes = old.groupBy("field").agg(F.sum("n").alias("old_rows"))
    now = _value_counts(new, fields, "string", by)
    totals = now.groupBy(by, "field").agg(F.sum("n").alias("rows")).join(sizes, "field", "left")
    same = (F.col("now.field") == F.col("old.field")) & F.col("now.value").eqNullSafe(F.col("old.value"))
    both = now.alias("now").join(old.alias("old"), same, "left").select(
        F.col(f"now.{by}"), "now.field", "now.n", F.coalesce("old.n", F.lit(0)).alias("old_n")
    )
    shares = both.join(totals, [by, "field"])
    difference = F.abs(F.col("n") / F.col("rows") - F.col("old_n") / F.col("old_rows"))
    missing = (F.first("old_rows") - F.sum("old_n")) / F.first("old_rows")
    distance = F.least(F.lit(1.0), (F.sum(difference) + missing) / 2)
    return shares.groupBy(by, "field").agg(F.first("rows").alias("rows"), distance.alias("distance"))


def numeric_distances(history: DataFrame, new: DataFrame, fields: Sequence[str], by: str) -> DataFrame:
    """(by, field, rows, distance): Kolmogorov-Smirnov distance of each group of ``new`` from ``history``.

    The largest difference between the two shares of rows at or below a value,
    null below every number. It is reached at a value of the group or just below
    one, so the history's running counts are needed only there.
    """
    folder = run_folder(new.sparkSession, "drift")
    old = _value_counts(history, fields, "double")
    now = materialize(_value_counts(new, fields, "double", by), f"{folder}/counts")
    # Null sorts first, and joins need a value that equals itself.
    lowest = lambda df: df.withColumn("value", F.coalesce("value", F.lit(float("-inf"))))
    old, now = lowest(old), lowest(now)
    points = old.unionByName(now.select("field", "value", F.lit(0).cast("long").alias("n")))
    points = points.groupBy("field", "value").agg(F.sum("n").alias("old_n"))
    old_sums = running_totals(points, ["field"], "value", "old_n", "old_below")
    sums = running_totals(now, [by, "field"], "value", "n", "below")
    both = sums.join(old_sums, ["field", "value"])
    both = both.join(now.groupBy(by, "field").agg(F.sum("n").alias("rows")), [by, "field"])
    both = both.join(old.groupBy("field").agg(F.sum("n").alias("old_rows")), "field", "left")
    at = F.abs(F.col("below") / F.col("rows") - F.col("old_below") / F.col("old_rows"))
    under = F.abs((F.col("below") - F.col("n")) / F.col("rows") - (F.col("old_below") - F.col("old_n")) / F.col("old_rows"))
    return both.groupBy(by, "field").agg(F.first("rows").alias("rows"), F.max(F.greatest(at, under)).alias("distance"))
