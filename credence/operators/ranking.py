"""Number and add up the rows of each group in order, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.session import materialize, run_folder

# monotonically_increasing_id() holds the partition above these bits and the row below.
ROW_BITS = 33


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` (from 0) of each row in its ``group`` by ``order``.

    A window would bring a whole group into one task. Here a distributed sort
    cuts the groups into ranges, and only the number of rows that each range
    holds of each group is added up. The sorted rows are written once, so that
    both steps see the same ranges.
    """
    keys = [F.col(group).asc_nulls_last(), *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ranged = materialize(ranged, run_folder(df.sparkSession, "ranked")).withColumn("_part", F.shiftright("_at", ROW_BITS))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_range"))
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    same = (F.col("_part") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group"))
    rank = (F.col("_before") + F.col("_at") - F.col("_first")).alias("rank")
    return ranged.join(starts, same).select(*df.columns, rank)


def running_totals(df: DataFrame, groups: Sequence[str], order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the group up to and including this one.

    A distributed sort cuts the groups into ranges. One window adds up within a
    range, another over the sums of the ranges, so no task holds a whole group.
    Rows are expected to differ in ``groups`` and ``order``.
    """
    keys = [*groups, order]
    ranged = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, run_folder(df.sparkSession, "ranges"))
    within = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*groups, "_range").agg(F.sum(value).alias("_sum"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    sums = ranged.withColumn("_here", F.sum(value).over(within)).join(ranges, [*groups, "_range"])
    return sums.select(*df.columns, (F.col("_before") + F.col("_here")).alias(total))
