"""Mix sources to target weights by systematic sampling.

Each source gets a target share of the words. Every document of a source
expects the same number of copies (target over the source's size). Laid end
to end in a fixed order, these expectations form a ruler; one random offset
per source shifts it, and a document is emitted once per whole number that
its stretch crosses. The order is by size, so the errors of neighbours cancel
and a source misses its target by less than its longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.text import words
from credence.session import materialize, run_folder

# monotonically_increasing_id() holds the partition above these bits and the row below.
ROW_BITS = 33


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """``source, source_size, target`` for sized documents (``source, size``).

    Sources sorted by code point (null last) weigh ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``max_copies`` times its
    source's size; the excess is shared out again by weight. The level at
    which that settles follows from sums over the sources in the order in
    which they reach their caps, one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
    )
    capped_before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - capped_before) / weight_left
    levels = sources.withColumn("level", level)
    settled = F.min_by("level", F.when(F.col("level") <= F.col("cap_level") * (1 + 1e-12), F.col("cap_level")))
    return levels.withColumn("settled", settled.over(whole)).select(
        "source", "source_size", F.least(F.col("settled") * F.col("weight"), F.col("cap")).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_copies: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document enters the mix.

    Returns ``id, source, size`` (words), ``source_size, target, copies`` and
    ``taken`` (size times copies). Null and empty texts have size 0 and take
    nothing; a null source is a source of its own. Rows that share id and
    source count as one document whose sizes add up. The outcome depends only
    on the rows and ``seed``, not on how they are partitioned.
    """
    size = F.size(words(F.col(text_col))).cast("long")
    sized = (
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
        .groupBy("id", "source")
        .agg(F.sum("size").alias("size"))
    )
    order = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("id").asc()]
    ranged = sized.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("at", F.monotonically_increasing_id())
    ranged = materialize(ranged, run_folder(docs.sparkSession, "mix-order"))

    # Where each source's rows begin in each partition, and how many it has in earlier ones.
    part = F.shiftright("at", ROW_BITS)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("source", part.alias("part"))
        .agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "start_source")
    )
    targets = source_targets(ranged, weights, max_copies).withColumnRenamed("source", "target_source")
    facts = starts.join(targets, F.col("start_source").eqNullSafe(F.col("target_source")))
    rows = ranged.withColumn("part", part).join(
        facts.withColumnRenamed("part", "start_part"),
        (F.col("part") == F.col("start_part")) & F.col("source").eqNullSafe(F.col("start_source")),
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 31)) + 0.5) / float(1 << 31)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("before") + F.col("at") - F.col("first_at")
    crossed = F.floor(offset + (rank + 1) * F.col("rate")) - F.floor(offset + rank * F.col("rate"))
    copies = F.least(crossed, F.ceil("rate")).cast("int")
    return (
        rows.withColumn("rate", rate)
        .withColumn("copies", copies)
        .select("id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The mixed rows: each row of ``docs`` as often as ``plan_mix`` takes it, with ``copy_no`` from 1.

    Rows keep all their columns. Documents with no words take up no room in
    the mix and are kept once or not at all, like their source's others.
    """
    plan = plan_mix(docs, id_col=id_col, source_col=source_col, **options).where("copies > 0")
    plan = plan.select(F.col("id").alias("_plan_id"), F.col("source").alias("_plan_source"), F.col("copies").alias("_copies"))
    same = docs[id_col].eqNullSafe(F.col("_plan_id")) & docs[source_col].eqNullSafe(F.col("_plan_source"))
    copy_no = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy_no")
    return docs.join(plan, same).select(*[docs[c] for c in docs.columns if c != "copy_no"], copy_no)
