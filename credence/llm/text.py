"""Words of a text, as Spark columns and as Arrow arrays.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
LETTERS_AND_DIGITS = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\t-\r ]+"))


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits: ``words`` without case and punctuation."""
    spaced = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), LETTERS_AND_DIGITS, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also where ``use`` needs it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of ``text`` (one row at least).

    Keeps a task's working arrays small however long the texts are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and the offsets at which each text's words begin and end."""
    texts = pc.ascii_trim(pc.fill_null(texts.cast(pa.large_string()), ""), characters=WHITE_SPACE)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    if blank.any():
        flat = flat.filter(pc.not_equal(flat, ""))
        counts[blank] = 0
    return flat, np.concatenate(([0], np.cumsum(counts)))


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """One string per stretch of ``words`` between neighbouring ``offsets``, the words joined by a space."""
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), words.cast(pa.string()))
    return pc.binary_join(lists, " ")
