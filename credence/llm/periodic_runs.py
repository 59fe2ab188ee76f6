"""Find stretches of text that repeat themselves word for word, and keep one period of each.

Periods are searched by octave: 1, 2 to 3, 4 to 7 and so on. For the octave
that begins at b, texts are laid out in blocks of b words, and TILE_BLOCKS
blocks make a tile. Blocks whose words all return one period later are found
by hashes. Where a row of them ends inside its tile, the Z-functions at that
boundary (how far the text there repeats itself, forwards and backwards) say
where the period really ends. Every tile is solved on its own. Its fragments
are shuffled by text and period and stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.hashing import GOLDEN, mix
from credence.llm.text import slices, split_words, with_value, words
from credence.session import materialize, run_folder

MIN_LENGTH = 6
MIN_PERIODS = 4
TILE_BLOCKS = 64


def z_function(words: Sequence[int]) -> list[int]:
    """For each position, for how many words the sequence there equals its own beginning."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def octave_fragments(words: np.ndarray, windows: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """``period, start, end``: stretches of positions whose word returns ``period`` places later.

    ``windows`` holds a hash of the ``octave`` words from each position on.
    Periods are ``octave`` (a power of two) or more, less than twice that, and
    not multiples of a smaller one. Fragments of neighbouring tiles touch, and
    together they cover every stretch of three periods or more.
    """
    b = octave
    blocks = windows[: len(windows) // b * b].reshape(-1, b)
    # The next block's windows begin b, b + 1, ... words after this block's first: one column per period.
    returns = np.zeros((len(blocks) + 1, b), dtype=bool)
    returns[1:-1] = blocks[1:] == blocks[:-1, :1]
    edge = (np.arange(len(blocks)) % TILE_BLOCKS == 0)[:, None]
    first = returns[1:-1] & (edge[:-1] | ~returns[:-2])
    last = returns[1:-1] & (edge[1:] | ~returns[2:])
    # Column by column, the first and last blocks of the rows take turns.
    more, begin = np.nonzero(first.T)
    end = np.nonzero(last.T)[1]
    # Three periods fill two blocks at least, if no tile ends there.
    worth = (end > begin) | (begin % TILE_BLOCKS == 0) | ((end + 1) % TILE_BLOCKS == 0)

    @lru_cache(maxsize=TILE_BLOCKS)
    def ahead(block: int) -> list[int]:
        return z_function(words[block * b : (block + 4) * b].tolist())

    @lru_cache(maxsize=TILE_BLOCKS)
    def behind(block: int) -> list[int]:
        """How many words before the block return later, by the period counted down from two blocks."""
        at, start = block * b, max(0, block - 1) * b
        before, around = words[start:at][::-1], words[start : at + 2 * b][::-1]
        # The mark between the two is no word.
        return z_function([*before.tolist(), None, *around.tolist()])[len(before) + 1 :]

    @lru_cache(maxsize=TILE_BLOCKS)
    def smaller(block: int) -> list[int]:
        return [d for d in range(1, b) if d + ahead(block)[d] >= b]

    found = []
    order = np.flatnonzero(worth)[np.argsort(begin[worth], kind="stable")]
    for q, i, j in zip((more[order] + b).tolist(), begin[order].tolist(), end[order].tolist()):
        if any(q % d == 0 and d + ahead(i)[d] >= q for d in smaller(i)):
            continue
        start, stop = i * b, (j + 1) * b
        cut_before, cut_after = i % TILE_BLOCKS == 0 and returns[i, q - b], (j + 1) % TILE_BLOCKS == 0 and returns[j + 2, q - b]
        if not cut_before:
            start -= behind(i)[min(2 * b, len(words) - i * b) - q]
        if not cut_after:
            stop = j * b + ahead(j)[q]
        if cut_before or cut_after or stop - start >= (MIN_PERIODS - 1) * q:
            found.append((q, start, stop))
    return found


def _fragments(texts: DataFrame) -> DataFrame:
    """``key, period, start, end`` of all tiles of ``texts`` (``key, text``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, offsets = split_words(batch.column("text"))
            # Each text ends in a word of its own, so no period reaches into the next one.
            n_words = np.diff(offsets)
            words = np.insert(flat.dictionary_encode().indices.to_numpy().astype(np.int64), offsets[1:], -1 - np.arange(len(n_words)))
            text, octave = np.repeat(np.arange(len(n_words)), n_words + 1), 1
            windows = mix(words.view(np.uint64) * GOLDEN)
            while True:
                long_enough = n_words[text] >= MIN_PERIODS * octave
                words, windows, text = words[long_enough], windows[long_enough], text[long_enough]
                if not len(words):
                    break
                found = octave_fragments(words, windows, octave)
                if found:
                    period, start, end = np.array(found, dtype=np.int64).T
                    first = np.searchsorted(text, text[start])
                    columns = [batch.column("key").take(pa.array(text[start])), *map(pa.array, (period, start - first, end - first))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "period", "start", "end"])
                # A window twice as wide, from the hashes of its halves.
                windows = mix(windows * GOLDEN + np.concatenate((windows[octave:], np.zeros(octave, dtype=np.uint64))))
                octave *= 2

    return texts.mapInArrow(search, "key string, period long, start long, end long")


def _stitched(intervals: DataFrame, *group: str) -> DataFrame:
    """``intervals`` (``start, end``) of each group, those that touch or overlap made one."""
    in_order = Window.partitionBy(*group).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    widest = intervals.groupBy(*group, "start").agg(F.max("end").alias("end"))
    islands = widest.withColumn("_begins", begins).withColumn("_island", F.sum("_begins").over(in_order))
    return islands.groupBy(*group, "_island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_island")


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus ``runs`` and ``collapsed``.

    A run is a stretch of at least six words and four times its smallest
    period (words a period apart are equal) that cannot be made longer.
    ``runs`` lists ``start`` (the first word's number, from 0), ``period`` and
    ``length`` in words, by start, then period. ``collapsed`` is the text's
    words joined by one space, of every run only its first period, unless
    another run takes those words too.

    A null or empty text has no runs and collapses to an empty text. Equal
    texts are searched alike, so repeated rows, ids and null ids do not
    matter. Columns already called ``runs`` or ``collapsed`` are replaced.
    """
    folder = run_folder(docs.sparkSession, "periodic-runs")
    text = F.coalesce(F.col(text_col), F.lit(""))
    fragments = materialize(_fragments(docs.select(F.md5(text).alias("key"), text.alias("text"))).distinct(), f"{folder}/fragments")
    length = F.col("end") + F.col("period") - F.col("start")
    runs = _stitched(fragments, "key", "period").select("key", "start", "period", length.alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(MIN_LENGTH), MIN_PERIODS * F.col("period")))
    runs = materialize(runs, f"{folder}/runs")
    listed = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    repeats = runs.select("key", (F.col("start") + F.col("period")).alias("start"), (F.col("start") + F.col("length")).alias("end"))
    dropped = _stitched(repeats, "key").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("dropped"))
    found = materialize(listed.join(dropped, "key"), f"{folder}/found")

    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.md5(text).alias("key"), text.alias("text"))
    rows = rows.join(found, "key", "left")

    def stretches(words: Column) -> Column:
        """The words between the dropped stretches."""
        begin = lambda k: F.when(k > 0, F.get("dropped", k - 1)["end"]).otherwise(0)
        end = lambda k: F.coalesce(F.get("dropped", k)["start"], F.size(words))
        stretch = lambda k: F.slice(words, (begin(k) + 1).cast("int"), (end(k) - begin(k)).cast("int"))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), stretch))

    kept_words = F.when(F.col("dropped").isNull(), words(F.col("text"))).otherwise(with_value(words(F.col("text")), stretches))
    collapsed = F.array_join(kept_words, " ")
    no_runs = F.array().cast(found.schema["runs"].dataType)
    return rows.select("row.*", F.coalesce("runs", no_runs).alias("runs"), collapsed.alias("collapsed"))
