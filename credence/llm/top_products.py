"""Exact nearest vectors by inner product, found with one threshold for all parts of a vector.

Each vector is cut into two slices, and an inner product is the sum of the
products of its slices. The search runs in three phases:

1. Every slice lists its locally best candidates for each query. Their whole
   products show a score that at least k candidates reach: the cutoff.
2. A candidate that reaches the cutoff has a slice with at least half of it.
   Each slice reports all candidates that do, and no others can be among the best.
3. Where only one slice reported a candidate, its whole product is worked out.

Queries and candidates meet in blocks. Equal vectors are one candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.vectors import as_matrix, exact_product, scaled_vectors
from credence.session import materialize, run_folder

SLICES = 2
# Vectors in a block, and products that a task holds at once.
BLOCK_ROWS = 4096
PRODUCTS_AT_ONCE = 1 << 22
# Entries per query and slice from which the cutoff is taken.
LIST_ENTRIES = 64


def _blocks(vectors: DataFrame, number: str, dims: int, n_blocks: int, *columns: str) -> DataFrame:
    """``slice, block, <number>s``: the slices of all vectors, packed into blocks of about equal size."""
    cuts = [dims * s // SLICES for s in range(SLICES + 1)]
    parts = [F.struct(F.lit(s).alias("slice"), F.slice("v", a + 1, b - a).alias("part")) for s, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows = vectors.select(number, *columns, F.explode(F.array(*parts)).alias("p"))
    block = F.pmod(F.xxhash64(number), F.lit(n_blocks)).cast("int").alias("block")
    packed = F.collect_list(F.struct(number, *columns, "p.part")).alias(f"{number}s")
    return rows.groupBy("p.slice", block).agg(packed)


def _local_entries(queries: DataFrame, candidates: DataFrame, sizes: tuple[int, int, int], best: int) -> DataFrame:
    """``q, c, slice, part``: what each slice reports of the candidates for each query.

    For queries without a ``cutoff`` these are the ``best`` entries of every
    block, otherwise all entries with their share of the cutoff.
    """
    dims, n_queries, n_candidates = sizes
    spark = queries.sparkSession
    # Small tables are cut finer, so that every core has a block.
    n_blocks = max(-(-n_candidates // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-n_candidates // 64)))
    candidate_blocks = _blocks(candidates, "c", dims, n_blocks)
    query_blocks = _blocks(queries, "q", dims, -(-n_queries // BLOCK_ROWS), "cutoff").withColumnRenamed("block", "query_block")
    query_blocks = query_blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    tasks = SLICES * n_blocks
    tiles = candidate_blocks.repartition(tasks, "slice", "block").join(query_blocks.repartition(tasks, "slice", "block"), ["slice", "block"])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, offered = batch.column("qs")[row].values, batch.column("cs")[row].values
                q, c = asked.field("q").to_numpy(), offered.field("c").to_numpy()
                open_ended = pc.is_null(asked.field("cutoff")).to_numpy(zero_copy_only=False)
                share = -(-pc.fill_null(asked.field("cutoff"), 0).to_numpy() // SLICES)
                a, b = as_matrix(asked.field("part")), as_matrix(offered.field("part")).T
                strip = max(1, PRODUCTS_AT_ONCE // len(c))
                for start in range(0, len(q), strip):
                    parts = exact_product(a[start : start + strip], b)
                    sufficient = parts >= share[start : start + strip, None]
                    listed = np.flatnonzero(open_ended[start : start + strip])
                    sufficient[listed] = False
                    sufficient[listed[:, None], np.argsort(-parts[listed], axis=1)[:, :best]] = True
                    i, j = np.nonzero(sufficient)
                    slices = np.full(len(i), batch.column("slice")[row].as_py(), dtype=np.int32)
                    columns = [pa.array(q[start + i]), pa.array(c[j]), pa.array(slices), pa.array(parts[i, j].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["q", "c", "slice", "part"])

    return tiles.select("slice", "qs", "cs").mapInArrow(report, "q long, c long, slice int, part long")


def _whole_products(pairs: DataFrame, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``q, c, score`` of the given pairs."""
    rows = pairs.join(candidates.select("c", F.col("v").alias("cv")), "c").join(queries.select("q", F.col("v").alias("qv")), "q")
    terms = F.zip_with("qv", "cv", lambda x, y: x.cast("long") * y)
    return rows.select("q", "c", F.aggregate(terms, F.lit(0).cast("long"), lambda total, x: total + x).alias("score"))


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` other rows with the largest inner product for every query.

    ``is_query`` says which rows of ``vectors`` are queries; all rows are
    candidates. Components count as ``floor(scale * x)``, so scores are exact
    whole numbers; they must fit 64 bits. Equal scores rank by id, ``rank``
    starts at 1, and queries with fewer than ``k`` candidates get them all.

    Rows without an id, and vectors that are null, of unusual length or hold
    null or non-finite components, take no part. Repeated rows count once.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "largest-products")
    rows = scaled_vectors(vectors, scale, id_col, vector_col, F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null")
    rows = materialize(rows.groupBy("id", "v").agg(F.max("asks").alias("asks")), f"{folder}/rows")
    queries = rows.where("asks").select(F.monotonically_increasing_id().alias("q"), "id", "v")
    queries = materialize(queries, f"{folder}/queries")
    # Of equal vectors only the smallest ids can be among the best; one more stands in for the query itself.
    order = Window.partitionBy("v").orderBy("id")
    first = rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k + 1)
    candidates = first.groupBy("v").agg(F.collect_list("id").alias("ids")).withColumn("c", F.monotonically_increasing_id())
    candidates = materialize(candidates, f"{folder}/candidates")
    n_queries, dims = queries.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    id_type = rows.schema["id"].dataType.simpleString()
    if not n_queries:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score long")
    sizes = (dims, n_queries, candidates.count())

    unbounded = queries.select("q", "v", F.lit(None).cast("long").alias("cutoff"))
    lists = _local_entries(unbounded, candidates, sizes, k + 1)
    place = F.row_number().over(Window.partitionBy("q", "slice").orderBy(F.desc("part")))
    lists = lists.withColumn("_place", place).where(F.col("_place") <= LIST_ENTRIES).select("q", "c").distinct()
    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score")))
    cutoffs = _whole_products(lists, queries, candidates).withColumn("_place", place).where(F.col("_place") == k + 1)
    # With fewer candidates than places every candidate is sufficient.
    lowest = F.lit(-(1 << 62)).cast("long")
    bounded = queries.join(cutoffs.select("q", "score"), "q", "left").select("q", "v", F.coalesce("score", lowest).alias("cutoff"))
    bounded = materialize(bounded, f"{folder}/cutoffs")

    entries = _local_entries(bounded, candidates, sizes, k + 1).groupBy("q", "c").agg(F.sum("part").alias("score"), F.count("slice").alias("n"))
    entries = materialize(entries, f"{folder}/entries")
    known = entries.where(F.col("n") == SLICES).select("q", "c", "score")
    rest = _whole_products(entries.where(F.col("n") < SLICES).select("q", "c"), queries, candidates)
    scores = known.unionByName(rest).join(bounded.select("q", "cutoff"), "q").where("score >= cutoff")
    named = scores.join(candidates.select("c", "ids"), "c").join(queries.select("q", F.col("id").alias("query_id")), "q")
    named = named.select("q", "query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id")).cast("int").alias("rank")
    return named.select("query_id", rank, "id", "score").where(F.col("rank") <= k)
