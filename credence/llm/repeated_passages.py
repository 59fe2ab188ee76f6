"""Remove passages that stand more than once in a corpus.

A window is a fixed number of consecutive words. Every word covered by a
window that starts anywhere else too is removed, first occurrences included.

The corpus is its own reference, in shards. The words of a window select one
short run of words in it, its anchor, so equal windows have equal anchors.
The first place of an anchor in the corpus names the shard: a small block of
that document. Passages around repeated anchors go to their shards, where
equal ones collapse to one with a count. Each shard builds a suffix automaton
of its passages and streams them through it: the matching statistics tell
which windows occur more than once, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.groups import MAX_BROADCAST_IDS, with_some
from credence.llm.hashing import mix, word_hashes
from credence.llm.text import join_words, slices, split_words
from credence.session import materialize, row_count_at_most, run_folder

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
# Words of a reference document that share a shard.
SHARD_WORDS = 128
# A shard with more different passages than this is cut into single windows.
MAX_PASSAGES = 5_000
BASE = 0xD6E8FEB86659FD93


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, from running sums: equal runs have equal hashes wherever they stand."""
    powers = np.cumprod(np.full(len(hashes), BASE, dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)))
    inverse = np.cumprod(np.full(len(hashes) - width + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64))
    return mix((sums[width:] - sums[:-width]) * inverse)


def window_anchors(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows within one text, the anchor's place in each, and the hash of the run at every place."""
    width = min(ANCHOR_WORDS, window)
    if len(hashes) < window:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    runs = run_hashes(hashes, width)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text_of[: len(hashes) - window + 1] == text_of[window - 1 :])
    lowest = sliding_window_view(runs, window - width + 1).argmin(axis=1)
    return starts, starts + lowest[starts], runs


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """``anchor, id, at`` for each anchor of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            _, places, runs = window_anchors(word_hashes(words), offsets, window)
            places = places[np.flatnonzero(np.diff(places, prepend=-1))]
            text = np.searchsorted(offsets, places, side="right") - 1
            ids = batch.column("id").take(pa.array(text))
            at = pa.array((places - offsets[text]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(runs[places].view(np.int64)), ids, at], ["anchor", "id", "at"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"anchor long, id {id_type}, at int")


def _passages(marked: DataFrame, window: int) -> DataFrame:
    """``id, start, shard, words``: the stretches of each text whose windows belong to one shard."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            starts, places, _ = window_anchors(word_hashes(words), offsets, window)
            marks = batch.column("marks")
            of_text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(marks).to_numpy(zero_copy_only=False))
            flat = marks.flatten()
            shard = np.zeros(len(words), dtype=np.int64)
            known = np.zeros(len(words), dtype=bool)
            where = offsets[of_text] + flat.field("at").to_numpy()
            shard[where], known[where] = flat.field("shard").to_numpy(), True
            starts, places = starts[known[places]], places[known[places]]
            if not len(starts):
                continue
            new = np.concatenate(([True], (np.diff(starts) != 1) | (np.diff(shard[places]) != 0)))
            # Neighbouring windows of two texts never follow each other: a text's last words start no window.
            first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
            text = np.searchsorted(offsets, first, side="right") - 1
            within = words.take(pa.array(np.concatenate([np.arange(a, b + window) for a, b in zip(first, last)])))
            columns = [
                batch.column("id").take(pa.array(text)),
                pa.array((first - offsets[text]).astype(np.int32)),
                pa.array(shard[places[new]]),
                join_words(within, np.concatenate(([0], np.cumsum(last - first + window)))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "shard", "words"])

    id_type = marked.schema["id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"id {id_type}, start int, shard long, words string")


class SuffixAutomaton:
    """All substrings of a set of word sequences, with the number of places where each stands."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.length) - 1

    def add(self, words: list, times: int) -> None:
        """Add a sequence that stands in ``times`` places."""
        following, link, length, count = self.next, self.link, self.length, self.count
        last = 0
        for word in words:
            known = following[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
            else:
                p = last
                last = self._state(length[p] + 1, {}, 0) if known is None else -1
                while known is None and p != -1:
                    following[p][word] = last
                    p = link[p]
                    known = following[p].get(word) if p != -1 else None
                if p != -1:
                    if length[known] == length[p] + 1:
                        link[last] = known
                    else:
                        copy = self._state(length[p] + 1, dict(following[known]), link[known])
                        link[known] = copy
                        if last == -1:
                            last = copy
                        else:
                            link[last] = copy
                        while p != -1 and following[p].get(word) == known:
                            following[p][word] = copy
                            p = link[p]
            count[last] += times

    def close(self) -> None:
        """Pass the counts of longer substrings on to their suffixes; call once, after the last ``add``."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated_ends(self, words: list, window: int) -> list[int]:
        """Ends of the windows of ``words`` (a sequence added before) that stand in more than one place."""
        ends, state, matched = [], 0, 0
        following, link, length, count = self.next, self.link, self.length, self.count
        for end, word in enumerate(words, 1):
            state, matched = following[state][word], matched + 1
            while length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            if matched >= window and count[state] > 1:
                ends.append(end)
        return ends


def repeated_ranges(passages: list[tuple[str, int]], window: int) -> list[list[tuple[int, int]]]:
    """For each passage of a shard (its words, and how often it stands), the word ranges under repeated windows."""
    split = [(text.split(" "), times) for text, times in passages]
    automaton = SuffixAutomaton()
    if any(times == 1 for _, times in split):
        for words, times in split:
            automaton.add(words, times)
        automaton.close()
    found = []
    for words, times in split:
        ranges: list[tuple[int, int]] = []
        for end in automaton.repeated_ends(words, window) if times == 1 else ():
            start = ranges.pop()[0] if ranges and ranges[-1][1] >= end - window else end - window
            ranges.append((start, end))
        found.append(ranges if times == 1 else [(0, len(words))])
    return found


def _judged(passages: DataFrame, window: int) -> DataFrame:
    """``shard, passage, ranges`` for the distinct passages (``shard, passage, words, times``) of each shard."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []

        def result() -> pa.RecordBatch:
            ranges = repeated_ranges([(words, times) for _, words, times in rows], window)
            lists = pa.array([[{"first": a, "end": b} for a, b in r] for r in ranges], RANGES)
            hashes = pa.array([h for h, _, _ in rows], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([shard] * len(rows), pa.int64()), hashes, lists], ["shard", "passage", "ranges"])

        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("shard", "passage", "words", "times"))):
                if key != shard and rows:
                    yield result()
                    rows = []
                shard = key
                rows.append(row)
        if rows:
            yield result()

    sorted_shards = passages.repartition("shard").sortWithinPartitions("shard")
    sorted_shards = sorted_shards.select("shard", "passage", "words", "times")
    return sorted_shards.mapInArrow(judge, "shard long, passage long, ranges array<struct<first:int,end:int>>")


RANGES = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def _single_windows(passages: DataFrame, window: int) -> DataFrame:
    """Cut passages into their windows, each in a shard of its own, so that equal windows alone meet."""
    words = F.split("words", " ")
    starts = F.sequence(F.lit(0), F.size("all_words") - window)
    cut = passages.withColumn("all_words", words).select("id", "start", "all_words", F.explode(starts).alias("k"))
    text = F.array_join(F.slice("all_words", F.col("k") + 1, window), " ")
    cut = cut.select("id", (F.col("start") + F.col("k")).alias("start"), text.alias("words"))
    return cut.select("id", "start", F.xxhash64("words").alias("shard"), "words")


def repeated_word_ranges(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ranges``: for documents with repeated windows, the ranges (first word, end) that these cover."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    anchors = materialize(_anchors(docs, window), run_folder(spark, "anchors"))
    first = anchors.groupBy("anchor").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    shards = first.where("n > 1").select("anchor", F.xxhash64("first.id", F.floor(F.col("first.at") / SHARD_WORDS)).alias("shard"))
    marks = anchors.join(shards, "anchor").groupBy("id").agg(F.collect_list(F.struct("at", "shard")).alias("marks"))
    marks = materialize(marks, run_folder(spark, "anchor-marks"))
    marked = with_some(docs, marks)
    passages = materialize(_passages(marked, window).withColumn("passage", F.xxhash64("words")), run_folder(spark, "passages"))

    def judged(rows: DataFrame) -> DataFrame:
        distinct = rows.groupBy("shard", "passage", "words").agg(F.count(F.lit(1)).alias("times"))
        return rows.drop("words").join(_judged(distinct, window), ["shard", "passage"])

    sizes = passages.groupBy("shard").agg(F.approx_count_distinct("passage").alias("n"))
    crowded = materialize(sizes.where(F.col("n") > MAX_PASSAGES).select("shard"), run_folder(spark, "crowded-shards"))
    if crowded.isEmpty():
        found = judged(passages)
    else:
        windows = _single_windows(passages.join(crowded, "shard", "left_semi"), window).withColumn("passage", F.lit(0).cast("long"))
        found = judged(passages.join(crowded, "shard", "left_anti")).unionByName(judged(windows))
    placed = F.transform("ranges", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["end"] + F.col("start")).alias("end")))
    return found.where(F.size("ranges") > 0).groupBy("id").agg(F.flatten(F.collect_list(placed)).alias("ranges"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept``: each document's words outside repeated windows, joined by one space.

    Null, empty and short texts have no window and keep all their words.
    Windows are judged on the input as it is, so a passage that stands twice
    goes twice, also within one document. Ids are expected to be unique.
    """
    spark = docs.sparkSession
    ranges = materialize(repeated_word_ranges(docs, window, id_col, text_col), run_folder(spark, "repeated-ranges"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            lists = batch.column("ranges")
            text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, offsets[text] + flat.field("first").to_numpy(), 1)
            np.add.at(change, offsets[text] + flat.field("end").to_numpy(), -1)
            stays = np.cumsum(change)[:-1] == 0
            before = np.concatenate(([0], np.cumsum(stays)))[offsets]
            kept = join_words(words.filter(pa.array(stays)), before)
            n_words, n_kept = np.diff(offsets), np.diff(before)
            columns = [batch.column("id"), pa.array(n_words), pa.array(n_words - n_kept), kept]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    changed = with_some(docs, ranges)
    ids = ranges.select("id")
    ids = F.broadcast(ids) if row_count_at_most(ids, MAX_BROADCAST_IDS) else ids
    unchanged = docs.join(ids, "id", "left_anti").withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words long, n_removed long, kept string"
    kept = changed.select("id", "text", "ranges").unionByName(unchanged).mapInArrow(keep, schema)
    return kept.withColumnRenamed("id", id_col)
