"""Remove lines that repeat, exactly or nearly, across documents.

Lines are compared in a normal form: words in lower case without punctuation.
Numbers count like words, since they may be all that tells two lines apart. Equal forms are settled by one aggregation. Each distinct
form gets MinHash bands of its words, enough of them that lines with one word
in ten changed almost surely share a band; a short line also gets the hash of
its words without each single one, so one changed word never parts it from
its copy. Lines that share a key are compared. Their edit similarity decides, and
one occurrence of each connected group of lines stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.groups import by_key, similar_groups, with_some
from credence.llm.hashing import GOLDEN, mix, word_hashes
from credence.llm.text import slices, split_words
from credence.session import materialize, run_folder

# With one word in ten changed, 9 of 11 words are shared: 1 - (1 - (9/11) ** ROWS) ** BANDS is 99%.
BANDS = 13
ROWS = 6
# Lines up to this many words are also compared without each of their words.
SHORT_WORDS = 12
# Shorter lines recur by chance; they are always kept.
MIN_WORDS = 5
# Lines of a bucket that are compared in one task.
BLOCK_LINES = 4096
LETTER_CLASSES = 32
PUNCTUATION = r"[^\p{L}\p{N}]+"


def normal_lines(lines: pa.Array) -> pa.Array:
    """Lower-case words joined by one space, punctuation as white space."""
    return pc.ascii_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(lines), PUNCTUATION, " "))


def line_keys(words: np.ndarray, which: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Keys of each line (one word at least) that similar lines share: BANDS bands, then those of short lines.

    ``words`` are hashes of distinct words, ``which`` the words of all lines in order.
    """
    n_words = np.diff(offsets)
    bands = np.zeros((len(n_words), BANDS), dtype=np.uint64)
    seeds = GOLDEN * np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)
    for k, seed in enumerate(seeds):
        values = (mix(words + seed) >> np.uint64(32)).astype(np.uint32)
        least = np.minimum.reduceat(values[which], offsets[:-1])
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] * GOLDEN + least)
    single = mix(words ^ GOLDEN)[which]
    bags = np.add.reduceat(single, offsets[:-1])
    short = n_words <= SHORT_WORDS
    of_short = np.repeat(short, n_words)
    owner = np.repeat(np.arange(len(n_words)), n_words)[of_short]
    keys = np.concatenate((bands.ravel(), mix(bags[short]), mix(bags[owner] - single[of_short])))
    order = np.argsort(np.concatenate((np.repeat(np.arange(len(n_words)), BANDS), np.flatnonzero(short), owner)), kind="stable")
    ends = np.cumsum(BANDS + np.where(short, n_words + 1, 0))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array((keys[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def _signed_lines(docs: DataFrame) -> DataFrame:
    """``id, line_no`` (from 0), ``k1, k2`` (128-bit hash of the normal form) and ``keys``, for lines long enough."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            lists = pc.split_pattern(pc.fill_null(batch.column("text"), "").cast(pa.large_string()), "\n")
            per_doc = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            line_no = np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            words, offsets = split_words(normal_lines(lists.flatten()))
            n_words = np.diff(offsets)
            long_enough = np.flatnonzero(n_words >= MIN_WORDS)
            if not len(long_enough):
                continue
            encoded = words.filter(pa.array(np.repeat(n_words >= MIN_WORDS, n_words))).dictionary_encode()
            distinct, which = word_hashes(encoded.dictionary), encoded.indices.to_numpy()
            hashes = distinct[which]
            offsets = np.concatenate(([0], np.cumsum(n_words[long_enough])))
            within = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
            placed = mix(hashes + GOLDEN * (within + 1).astype(np.uint64))
            k1 = np.add.reduceat(placed, offsets[:-1])
            k2 = np.add.reduceat(mix(placed ^ GOLDEN), offsets[:-1])
            owner = np.repeat(np.arange(batch.num_rows), per_doc)[long_enough]
            columns = [
                batch.column("id").take(pa.array(owner)),
                pa.array(line_no[long_enough].astype(np.int32)),
                pa.array(k1.view(np.int64)),
                pa.array(k2.view(np.int64)),
                line_keys(distinct, which, offsets),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "line_no", "k1", "k2", "keys"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, line_no int, k1 long, k2 long, keys array<int>")


def _line_texts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, text``: the normal form of the lines that ``places`` (``id, line``) locates."""
    spark = docs.sparkSession
    wanted = places.groupBy("line.id").agg(F.collect_list(F.struct("line.line_no", F.col("id").alias("number"))).alias("wanted"))
    wanted = materialize(wanted, run_folder(spark, "line-places"))
    cut = with_some(docs, wanted).select("wanted", F.split("text", "\n").alias("lines"))
    text_of = lambda w: F.struct(w["number"].alias("id"), F.get("lines", w["line_no"]).alias("text"))
    cut = cut.select(F.explode(F.transform("wanted", text_of)).alias("l")).select("l.*")
    plain = F.btrim(F.regexp_replace(F.lower("text"), PUNCTUATION, " "))
    return materialize(cut.select("id", plain.alias("text")), run_folder(spark, "line-texts"))


def edit_distance(a: str, b: str) -> int:
    """Fewest single-letter edits from ``a`` to ``b``; one whole-number step per letter of ``b`` (bit-parallel)."""
    start, limit = 0, min(len(a), len(b))
    while start < limit and a[start] == b[start]:
        start += 1
    end = 0
    while end < limit - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    # Bits say where the distance grows or falls from one letter of a to the next.
    grows, falls, distance = every, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        level = (((same & grows) + grows) ^ grows) | same
        up, down = falls | (every & ~(level | grows)), grows & level
        distance += (up >> last) - (down >> last)
        up, down = up << 1 | 1, down << 1
        steady = same | falls
        grows, falls = (down | ~(steady | up)) & every, up & steady & every
    return distance


def letter_counts(texts: pa.Array) -> np.ndarray:
    """Letters of each text counted in LETTER_CLASSES classes."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.int64) % LETTER_CLASSES
    cells = np.repeat(np.arange(len(texts)), lengths) * LETTER_CLASSES + letters
    return np.bincount(cells, minlength=len(texts) * LETTER_CLASSES).reshape(-1, LETTER_CLASSES)


def edits_allowed(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """How many edits may part texts with these letter counts; -1 where the counts alone need more."""
    allowed = np.floor(np.maximum(a.sum(axis=-1), b.sum(axis=-1)) * (1 - similarity) + 1e-9).astype(np.int64)
    more = (a - b).clip(0).sum(axis=-1)
    less = (b - a).clip(0).sum(axis=-1)
    return np.where(np.maximum(more, less) <= allowed, allowed, -1)


def _similar_pairs(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs of lines (``a, b``) alike enough by edit distance."""
    both = pairs.join(lines.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
    both = both.join(lines.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "b_text", 1 << 20):
            allowed = edits_allowed(letter_counts(batch.column("a_text")), letter_counts(batch.column("b_text")), similarity)
            near = batch.filter(pa.array(allowed >= 0))
            texts = zip(near.column("a_text").to_pylist(), near.column("b_text").to_pylist(), allowed[allowed >= 0].tolist())
            yield near.select(["a", "b"]).filter(pa.array([edit_distance(a, b) <= most for a, b, most in texts], pa.bool_()))

    return both.select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long")


def _links_across(members: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect the similar lines of each bucket (``key, id, group, outside``).

    A bucket is cut into blocks of about BLOCK_LINES. Lines stay in their block;
    only those outside the bucket's leading group visit the others.
    """
    members = materialize(members, run_folder(lines.sparkSession, "line-members"))
    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINES).cast("int").alias("blocks"))
    placed = members.join(blocks, "key").withColumn("home", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    visits = F.when(F.col("outside"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("home"))
    placed = placed.withColumn("block", F.explode(visits)).select(
        F.xxhash64("key", "block").alias("key"), "id", "group", "outside", (F.col("block") == F.col("home")).alias("home")
    )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_key(batches):
            outside, home = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("outside", "home"))
            groups, ids, texts = rows.column("group").to_numpy().copy(), rows.column("id").to_numpy(), rows.column("text")
            counts, links = letter_counts(texts), []
            for one in np.flatnonzero(outside):
                others = np.flatnonzero(home & (groups != groups[one]))
                allowed = edits_allowed(counts[one], counts[others], similarity)
                for other, most in zip(others[allowed >= 0].tolist(), allowed[allowed >= 0].tolist()):
                    if groups[other] != groups[one] and edit_distance(texts[int(one)].as_py(), texts[other].as_py()) <= most:
                        links.append((ids[one], ids[other]))
                        groups[groups == groups[other]] = groups[one]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(ends) for ends in zip(*links)], ["a", "b"])

    rows = placed.join(lines, "id").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(connect, "a long, b long")


def repeated_lines(docs: DataFrame, similarity: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, removed``: for documents with repeated lines, the numbers (from 0) of the lines to remove."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(_signed_lines(docs), run_folder(spark, "signed-lines"))
    place = F.struct("id", "line_no")
    distinct = signed.groupBy("k1", "k2").agg(F.min(place).alias("line"), F.first("keys").alias("keys"), F.count(F.lit(1)).alias("n"))
    distinct = materialize(distinct.withColumn("number", F.monotonically_increasing_id()), run_folder(spark, "distinct-lines"))
    buckets = distinct.select(F.col("number").alias("id"), F.posexplode("keys").alias("band", "bits"))
    # The keys behind the bands are of one kind, whatever their place.
    buckets = buckets.select("id", (F.col("bits").cast("long") * (BANDS + 1) + F.least("band", F.lit(BANDS))).alias("key"))
    # Only lines that share a key are read again.
    crowded = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("key")
    buckets = materialize(buckets.join(crowded, "key").distinct(), run_folder(spark, "line-keys"))
    places = distinct.select(F.col("number").alias("id"), "line").join(buckets.select("id").distinct(), "id")
    texts = _line_texts(places, docs)
    groups = similar_groups(
        buckets, lambda pairs: _similar_pairs(pairs, texts, similarity), "lines", lambda members: _links_across(members, texts, similarity)
    )
    # What stays is the first line of each group; every other occurrence goes.
    placed = distinct.select("k1", "k2", "line", "n", "number").join(groups.withColumnRenamed("id", "number"), "number", "left")
    firsts = placed.where("group is not null").groupBy("group").agg(F.min("line").alias("first"))
    kept = placed.join(firsts, "group", "left").select("k1", "k2", "n", "line", F.coalesce("first", "line").alias("kept"))
    kept = materialize(kept.where("n > 1 or line <> kept").select("k1", "k2", "kept"), run_folder(spark, "kept-lines"))
    gone = signed.select("k1", "k2", place.alias("line")).join(kept, ["k1", "k2"]).where("line <> kept")
    return gone.groupBy("line.id").agg(F.collect_set("line.line_no").alias("removed"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without its repeated lines, plus ``n_lines`` and ``n_removed``.

    Lines end at line feeds. A line stays if it has fewer than five words or
    is the first occurrence (by document id, then line) of its group; lines
    are in one group when links of edit similarity ``similarity`` or more in
    normal form connect them. Null texts stay null and have no lines. Ids are
    expected to be unique.
    """
    removed = repeated_lines(docs, similarity, id_col, text_col).select(F.col("id").alias("_changed_id"), "removed")
    rows = docs.join(removed, docs[id_col] == F.col("_changed_id"), "left")
    lines = F.split(docs[text_col], "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "removed")
    kept_text = F.array_join(F.transform(places, lambda k: F.get("_lines", k)), "\n")
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = rows.select(*[docs[c] for c in others], "removed", F.when(F.col("removed").isNotNull(), lines).alias("_lines"),
                       F.coalesce(F.length(docs[text_col]) - F.length(F.translate(docs[text_col], "\n", "")) + 1, F.lit(0)).alias("n_lines"))
    text = F.when(F.col("removed").isNull(), F.col(text_col)).otherwise(kept_text).alias(text_col)
    return rows.select(*[text if c == text_col else F.col(c) for c in others], "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
