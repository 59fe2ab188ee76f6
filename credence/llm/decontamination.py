"""Find benchmark items inside training documents.

A short item inside a long document has almost no resemblance to the whole,
so the search goes by containment: the share of the item's five-word shingles
that the document has. An item's signature is its smallest shingle hashes
(bottom-k MinHash). Items are partitioned by size, and the partition sets the
length of the signature: always more hashes than shingles may be missing at
the wanted containment, so no item above it can be overlooked. Documents that
hit enough of a signature are then compared with the item word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.text import plain_words
from credence.session import materialize, row_count_at_most, run_folder

SHINGLE_WORDS = 5
# Signature rows (16 bytes each) up to which they are sent to every task.
MAX_BROADCAST_ROWS = 2_000_000


def _positions(words: str) -> Column:
    """Start of each shingle of the array column ``words``, from 0; none for shorter arrays."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _shingle_hashes(words: str) -> Column:
    return F.transform(_positions(words), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)]))


def _shingles(words: str) -> Column:
    return F.array_distinct(F.transform(_positions(words), lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")))


def item_signatures(items: DataFrame, containment: float) -> DataFrame:
    """``item_id, hash, needed``: the signature of each item and how many of its hashes a match must hit."""
    hashed = items.select("item_id", F.array_sort(F.array_distinct(_shingle_hashes("words"))).alias("hashes"))
    n = F.size("hashes")
    partition = F.floor(F.log2(n.cast("double")))
    may_miss = lambda size: F.floor(size * (1 - containment) + 1e-9).cast("int")
    length = F.least(n, may_miss(F.pow(F.lit(2.0), partition + 1)) + 2)
    return (
        hashed.where(n > 0)
        .withColumn("needed", length - may_miss(n))
        .select("item_id", "needed", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id_col, item_id, n_shingles, n_found, containment`` for each document that holds an item.

    Case, punctuation and white space do not matter. Items of fewer than five
    words have no shingle and are never found; null texts hold nothing. Items
    that repeat under one id count once. Only pairs at ``containment`` or
    more are returned, all of them.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).alias("item_id"), plain_words(F.col(item_text_col)).alias("words"))
    items = materialize(items.dropDuplicates(), run_folder(spark, "benchmark-items"))
    signatures = materialize(item_signatures(items, containment), run_folder(spark, "benchmark-signatures"))
    if row_count_at_most(signatures, MAX_BROADCAST_ROWS):
        signatures = F.broadcast(signatures)

    texts = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    hashes = texts.select("id", F.explode(_shingle_hashes("words")).alias("hash"))
    hits = hashes.join(signatures, "hash").groupBy("id", "item_id", "needed", "hash").agg(F.lit(1).alias("one"))
    candidates = hits.groupBy("id", "item_id").agg(F.count("one").alias("hits"), F.min("needed").alias("needed"))
    candidates = materialize(candidates.where("hits >= needed").select("id", "item_id"), run_folder(spark, "benchmark-candidates"))

    # Written candidates have a known size, so Spark sends them to the documents when they are few.
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(candidates, "id")
    found = found.withColumn("doc_words", plain_words(F.col("text"))).drop("text")
    pairs = found.join(items, "item_id").select(
        "id", "item_id", _shingles("words").alias("wanted"), _shingles("doc_words").alias("present")
    )
    counted = pairs.select(
        "id", "item_id", F.size("wanted").alias("n_shingles"), F.size(F.array_intersect("wanted", "present")).alias("n_found")
    )
    share = F.col("n_found") / F.col("n_shingles")
    best = counted.withColumn("containment", share).where(share >= containment - 1e-12)
    keep = F.max(F.struct("containment", "n_shingles", "n_found")).alias("best")
    return best.groupBy("id", "item_id").agg(keep).select(
        F.col("id").alias(id_col), "item_id", "best.n_shingles", "best.n_found", "best.containment"
    )


def without_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked = contained_items(docs, items, id_col=id_col, **options).select(F.col(id_col).alias("_leaked_id"))
    return docs.join(leaked, docs[id_col] == F.col("_leaked_id"), "left_anti")
