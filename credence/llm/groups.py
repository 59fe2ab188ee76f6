"""Connected groups of similar rows, found without forming every pair of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.session import materialize, row_count_at_most, run_folder

# Ids (8 bytes each) up to which they are sent to every task.
MAX_BROADCAST_IDS = 1_000_000


def connected_groups(links: DataFrame) -> DataFrame:
    """``id, group`` for every id in ``links`` (``a, b``): the smallest id it reaches.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows. Each
    round is an aggregation and a join, so no node's neighbours ever meet in
    one task, and a chain shortens by a constant factor per round.
    """
    spark = links.sparkSession
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = materialize(links.where("a <> b").select(low, high).distinct(), run_folder(spark, "links"))
    while not _settled(edges):
        both = edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
        both = both.unionByName(edges.select(F.col("high").alias("u"), F.col("low").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("m").alias("low"), F.col("v").alias("high"))
        large = large.where("low <> high").distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("m"))
        hung = [F.struct(F.col("m").alias("low"), F.col(c).alias("high")) for c in ("high", "low")]
        small = large.join(smallest, "high").select(F.explode(F.array(*hung)).alias("e")).select("e.*")
        edges = materialize(small.where("low <> high").distinct(), run_folder(spark, "links"))
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("group"))
    return members.unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("group")).distinct())


def _settled(edges: DataFrame) -> bool:
    """True when every node hangs on one smallest node that itself hangs on none."""
    ends = [F.struct(F.col(c).alias("id"), F.lit(int(c == "high")).alias("hangs")) for c in ("high", "low")]
    nodes = edges.select(F.explode(F.array(*ends)).alias("n")).groupBy("n.id")
    nodes = nodes.agg(F.sum("n.hangs").alias("hangs"), F.min("n.hangs").alias("always"))
    return nodes.where("hangs > 1 or (hangs > 0 and always = 0)").isEmpty()


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``key`` (an integer), from batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if rest and rest[0].column("key")[0].as_py() != keys[start]:
                yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]


def similar_groups(
    buckets: DataFrame, verify: Callable[[DataFrame], DataFrame], name: str, across: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``id, group`` of the ids linked by verified pairs within ``buckets`` (``key, id``).

    ``verify`` takes candidate pairs (``a, b``) and returns those that are
    similar. The groups equal those of checking all pairs of every bucket,
    but most pairs are never formed:

    1. Each id is compared with one leader per bucket; most of a bucket of
       near copies is then one group.
    2. What is left to find are links between different groups of a bucket.
       One end of such a link lies outside the bucket's leading group, so
       only those outsiders are compared with the members of other groups.

    ``across`` does step 2: it takes the buckets in which different groups meet
    (``key, id, group, outside``), without their leaders, and returns links
    enough to connect what is similar in each.
    """
    spark = buckets.sparkSession
    leaders = buckets.groupBy("key").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(buckets.join(leaders.drop("n"), "key"), run_folder(spark, f"{name}-buckets"))
    stars = shared.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(verify(stars), run_folder(spark, f"{name}-links"))
    groups = materialize(connected_groups(links), run_folder(spark, f"{name}-groups"))

    member = groups.select(F.col("id"), F.col("group"))
    leading = groups.select(F.col("id").alias("leader"), F.col("group").alias("leading"))
    placed = shared.join(member, "id", "left").join(leading, "leader", "left")
    placed = placed.select("key", "id", "leader", F.coalesce("group", "id").alias("group"), F.coalesce("leading", "leader").alias("leading"))
    members = placed.where("id <> leader").select("key", "id", "group", (F.col("group") != F.col("leading")).alias("outside"))
    # Texts that share several buckets are compared in one of them.
    same_members = [F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("ids")]
    met = members.groupBy("key").agg(*same_members, (F.min("group") < F.max("group")).alias("mixed")).where("mixed")
    met = met.groupBy("n", "first", "ids").agg(F.min("key").alias("key")).select("key")
    return _merged(groups, materialize(across(members.join(met, "key")), run_folder(spark, f"{name}-more-links")))


def _merged(groups: DataFrame, more: DataFrame) -> DataFrame:
    """``groups`` after the links ``more`` (``a, b``)."""
    if more.isEmpty():
        return groups
    joined = groups.select(F.col("group").alias("a"), F.col("id").alias("b")).unionByName(more.select("a", "b"))
    return connected_groups(joined)


def with_some(docs: DataFrame, some: DataFrame) -> DataFrame:
    """Join documents with the rows there are for some of them; other texts are not shuffled when the ids are few."""
    ids = some.select("id")
    if row_count_at_most(ids, MAX_BROADCAST_IDS):
        docs = docs.join(F.broadcast(ids), "id", "left_semi")
    return docs.join(some, "id")
