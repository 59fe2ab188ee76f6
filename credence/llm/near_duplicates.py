"""Group near-duplicate documents by the overlap of their word shingles.

A document is a bag: each five-word shingle weighs as often as it occurs.
BagMinHash signs a bag so that two signatures agree in a component with the
chance of their weighted Jaccard similarity. Every shingle owns a hierarchy
of Poisson processes over its weight levels (one process per power of two, at
the rate of the levels it covers); a bag accepts the points at or below its
own weight, and each component keeps the bag's earliest point. Points are
drawn in order of time and stop once every component has one.

Bands of the signature propose pairs, the full bags decide them. Where many
texts share a band but not a group, their bags are compared block by block, so
that no pair leaves a task unless it connects two groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.groups import MAX_BROADCAST_IDS, by_key, similar_groups
from credence.llm.hashing import GOLDEN, mix, shingle_hashes, word_hashes
from credence.llm.text import slices, split_words
from credence.session import materialize, row_count_at_most, run_folder

SHINGLE_WORDS = 5
# 24 bands of 4: a pair at similarity 0.8 is missed with a chance of 3 in a million.
BANDS, ROWS = 24, 4
COMPONENTS = BANDS * ROWS
# Texts, and shingles of all of them, that one block of a band's texts should hold.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 500_000


def bag_signatures(shingles: np.ndarray, owner: np.ndarray, n_bags: int) -> np.ndarray:
    """BagMinHash of ``n_bags`` bags at once: a row of COMPONENTS hashes for each (zeros for an empty bag)."""
    signature = np.zeros(n_bags * COMPONENTS, dtype=np.uint64)
    if not len(shingles):
        return signature.reshape(n_bags, COMPONENTS)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))))
    weight = np.diff(np.append(first, len(shingles)))
    shingles, owner = shingles[first], owner[first]

    # One strip per power of two up to the weight: strip j covers the levels 2^j to 2^(j+1) - 1.
    strips = np.floor(np.log2(weight)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(weight)), strips)
    power = np.arange(len(which)) - np.repeat(np.cumsum(strips) - strips, strips)
    rate = np.left_shift(1, power).astype(np.float64)
    bag, limit = owner[which], weight[which].astype(np.float64)
    process = mix(shingles[which] + GOLDEN * (power + 1).astype(np.uint64))

    total = np.bincount(owner, weights=weight, minlength=n_bags)
    until = COMPONENTS / np.maximum(total, 1) * (np.log(COMPONENTS) + 5)
    earliest = np.full(n_bags * COMPONENTS, np.inf)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[bag])
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            draw = mix(process[live] ^ mix(np.full(1, step, dtype=np.uint64)))
            time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) / 2.0**53) / rate[live]
            early = time <= until[bag[live]]
            live, time, draw = live[early], time[early], draw[early]
            place = mix(draw + GOLDEN)
            level = rate[live] * (1 + (place >> np.uint64(32)).astype(np.float64) / 2.0**32)
            taken = np.floor(level) <= limit[live]
            cell = bag[live[taken]] * COMPONENTS + ((place[taken] & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)).astype(np.int64)
            np.minimum.at(earliest, cell, time[taken])
            best = time[taken] == earliest[cell]
            signature[cell[best]] = draw[taken][best]
        # Rarely a component got no point: draw those bags again, for longer.
        todo &= ~np.isfinite(earliest.reshape(n_bags, COMPONENTS)).all(axis=1)
        until[todo] *= 2
    return signature.reshape(n_bags, COMPONENTS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band: equal where all rows of the band are equal."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), BANDS))
    for row in range(ROWS):
        keys = mix(keys * GOLDEN + signatures[:, row::ROWS])
    return keys.view(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = split_words(pc.utf8_lower(texts))
    return word_hashes(flat), offsets


def _signed(docs: DataFrame) -> DataFrame:
    """``id, copy_key`` (equal for texts of equal words; null without words) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = _words(batch.column("text"))
            keys = band_keys(bag_signatures(*shingle_hashes(hashes, offsets, SHINGLE_WORDS), batch.num_rows))
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy_key"), bands], ["id", "copy_key", "bands"])

    blank = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")) == ""
    keyed = docs.withColumn("copy_key", F.when(~blank, F.md5(F.lower("text"))))
    id_type = docs.schema["id"].dataType.simpleString()
    return keyed.select("id", "copy_key", "text").mapInArrow(sign, f"id {id_type}, copy_key string, bands array<long>")


def bag_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: shared shingles over all shingles, each as often as it occurs."""
    shared = (a & b).total()
    return shared / max(a.total() + b.total() - shared, 1)


def text_bag(text: str) -> Counter:
    words = text.encode().split()
    return Counter(zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [tuple(words)])


def _similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose texts' bags reach ``threshold``."""
    spark = docs.sparkSession
    pairs = materialize(pairs, run_folder(spark, "near-pairs"))
    if pairs.isEmpty():
        return pairs
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    ids = F.broadcast(ids) if row_count_at_most(ids, MAX_BROADCAST_IDS) else ids
    texts = materialize(docs.join(ids, "id", "left_semi").select("id", F.lower("text").alias("text")), run_folder(spark, "near-texts"))
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
    both = both.join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bag = None, Counter()
        for batch in slices(batches, "b_text"):
            similar = []
            for a, a_text, b_text in zip(*(batch.column(c).to_pylist() for c in ("a", "a_text", "b_text"))):
                if a != last:
                    last, bag = a, text_bag(a_text)
                similar.append(bag_similarity(bag, text_bag(b_text)) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    id_type = docs.schema["id"].dataType.simpleString()
    return both.select("a", "b", "a_text", "b_text").mapInArrow(verify, f"a {id_type}, b {id_type}")


def bag_elements(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bags as sets: the n-th occurrence of a shingle in its bag becomes an element of its own. Returns elements and owners."""
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])))[: len(shingles)]
    place = np.arange(len(shingles))
    return mix(shingles + GOLDEN * (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)), owner


def connecting_links(elements: np.ndarray, sizes: np.ndarray, groups: np.ndarray, outside: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between different groups of a block, as places of two bags; none between groups already connected.

    ``elements`` are the sets of all bags in a row. Only bags marked
    ``outside`` are compared with the others.
    """
    distinct, elements = np.unique(elements, return_inverse=True)
    starts, links, groups = np.cumsum(sizes) - sizes, [], groups.copy()
    present = np.zeros(len(distinct), dtype=np.int64)
    for bag in np.flatnonzero(outside):
        own = elements[starts[bag] : starts[bag] + sizes[bag]]
        present[own] = 1
        shared = np.add.reduceat(present[elements], starts)
        present[own] = 0
        similar = np.flatnonzero((shared >= threshold * (sizes + sizes[bag] - shared)) & (groups != groups[bag]))
        for other in similar:
            if groups[other] != groups[bag]:
                links.append((bag, other))
                groups[groups == groups[other]] = groups[bag]
    return links


def _links_across(members: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect the similar texts of each bucket (``key, id, group, outside``)."""
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    members = materialize(members, run_folder(spark, "near-members"))
    ids = members.select("id").distinct()
    ids = F.broadcast(ids) if row_count_at_most(ids, MAX_BROADCAST_IDS) else ids

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            elements, owner = bag_elements(*shingle_hashes(*_words(batch.column("text")), SHINGLE_WORDS))
            sizes = np.bincount(owner, minlength=batch.num_rows)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(elements.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), lists], ["id", "size", "elements"])

    texts = docs.join(ids, "id", "left_semi").select("id", "text").mapInArrow(bags, f"id {id_type}, size long, elements array<long>")
    texts = materialize(texts.where("size > 0"), run_folder(spark, "near-bags"))
    n_blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int")
    blocks = members.join(texts.select("id", "size"), "id").groupBy("key").agg(n_blocks.alias("blocks"))
    # Every block meets every other one, and so its own texts too; a single block meets itself.
    placed = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or other <> block")
    placed = placed.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "id", F.xxhash64("group").alias("group"), "outside")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_key(batches):
            elements, sizes = rows.column("elements").flatten().to_numpy(), rows.column("size").to_numpy()
            outside = rows.column("outside").to_numpy(zero_copy_only=False)
            links = connecting_links(elements, sizes, rows.column("group").to_numpy(), outside, threshold)
            if links:
                a, b = (rows.column("id").take(pa.array(ends)) for ends in zip(*links))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    rows = placed.join(texts, "id").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(connect, f"a {id_type}, b {id_type}")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, group_id`` for each document: the smallest id among those it is linked with.

    Two documents are linked when the weighted Jaccard similarity of their
    bags of lower-case five-word shingles is at least ``threshold``; groups
    are what links connect. A text of one to four words is one shingle. Texts
    without words (null, empty, blank) are alike to nothing, each a group of
    its own. Ids are expected to be unique; rows that share one share a group.
    A row without an id joins the group of its whole copies and stands for none.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(_signed(docs), run_folder(spark, "signed-texts"))
    # Whole copies are settled by one aggregation; only one of them is compared with other texts.
    copies = signed.where("copy_key is not null and id is not null").groupBy("copy_key").agg(F.min(F.struct("id", "bands")).alias("first"))
    firsts = materialize(copies.select("copy_key", "first.*"), run_folder(spark, "distinct-texts"))
    buckets = firsts.select("id", F.explode("bands").alias("key"))
    groups = similar_groups(
        buckets, lambda pairs: _similar_pairs(pairs, docs, threshold), "near", lambda members: _links_across(members, docs, threshold)
    )
    by_copy = firsts.select("copy_key", "id").join(groups, "id", "left").select("copy_key", F.coalesce("group", "id").alias("group_id"))
    return signed.select("id", "copy_key").join(by_copy, "copy_key", "left").select(
        F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that come first in their group, with all their columns."""
    groups = near_duplicate_groups(docs, id_col=id_col, **options)
    later = groups.where(F.col(id_col) != F.col("group_id")).select(F.col(id_col).alias("_later_id")).distinct()
    return docs.join(later, docs[id_col] == F.col("_later_id"), "left_anti")
