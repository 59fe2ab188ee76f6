"""Count byte-pair-encoding tokens without producing them.

Distinct pre-tokens are held as one ragged numpy array of symbols. In each
round every sequence merges its own lowest-ranked adjacent pair, all
sequences at once, until no pair of any sequence has a rank; the symbols
left are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from credence.llm.text import slices, split_words

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
NO_PAIR = np.iinfo(np.int64).max
# Distinct words whose counts a task remembers before it starts afresh.
MAX_REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """Merge ranks of a lower-casing byte-level vocabulary with word-end symbols."""

    def __init__(self, definition: dict):
        vocabulary, suffix = definition["model"]["vocab"], definition["model"]["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in byte_characters()], dtype=np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in byte_characters()], dtype=np.int64)
        self.base = max(vocabulary.values()) + 1
        pairs = [p if isinstance(p, list) else p.split(" ") for p in definition["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged
        self.special = [t["content"] for t in definition["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; NO_PAIR where the vocabulary does not merge it."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def count(self, tokens: list[str]) -> np.ndarray:
        """Number of symbols that remain of each (non-empty) pre-token after all merges."""
        encoded = [t.encode() for t in tokens]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        counts = lengths.copy()
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols, sequence = self.inner[raw], np.repeat(np.arange(len(tokens)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_PAIR)
            inside = np.flatnonzero(sequence[:-1] == sequence[1:])
            rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(np.concatenate(([True], sequence[1:] != sequence[:-1])))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest_here = np.repeat(lowest, sizes)
            hits = np.flatnonzero((rank == lowest_here) & (rank != NO_PAIR))
            if not len(hits):
                break
            # In a run such as "aaaa" the pairs overlap: take every other one from the left.
            new_run = np.concatenate(([True], np.diff(hits) != 1))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = lowest_here != NO_PAIR
            keep[hits + 1] = False
            np.subtract.at(counts, sequence[hits], 1)
            symbols, sequence = symbols[keep], sequence[keep]
        return counts


class TokenCounter:
    """Counts tokens of whole texts, remembering the words it has merged.

    No token reaches over white space, so a text has the tokens of its words,
    and each distinct word is cut into pre-tokens and merged once.
    """

    def __init__(self, table: MergeTable):
        self.table, self.known = table, {}
        self.pattern = regex.compile(PRE_TOKEN.replace(r"\s", r"\t-\r "))
        # Which characters are letters depends on the Unicode version: beyond ASCII the library's own engine decides.
        self.split = pre_tokenizers.Split(Regex(PRE_TOKEN), "removed", invert=True)
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None

    def pre_tokens(self, word: str) -> list[str]:
        if word.isascii():
            return self.pattern.findall(word.lower())
        return [t for t, _ in self.split.pre_tokenize_str(self.normal.normalize_str(word))]

    def learn(self, words: list[str]) -> None:
        """Remember the number of tokens of each of these distinct words."""
        parts = [self.special.split(w) if self.special and "<|" in w else [w] for w in words]
        cut = [[t for part in p for t in self.pre_tokens(part)] for p in parts]
        distinct = list({t for tokens in cut for t in tokens})
        size = dict(zip(distinct, self.table.count(distinct).tolist() if distinct else [])).__getitem__
        self.known.update((w, len(p) - 1 + sum(map(size, tokens))) for w, p, tokens in zip(words, parts, cut))

    def count(self, texts: pa.Array) -> np.ndarray:
        flat, offsets = split_words(texts)
        encoded = flat.dictionary_encode()
        words = encoded.dictionary.to_pylist()
        if len(self.known) > MAX_REMEMBERED:
            self.known = {}
        self.learn([w for w in words if w not in self.known])
        sizes = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        totals = np.concatenate(([0], np.cumsum(sizes[encoded.indices.to_numpy()]))) if words else np.zeros(1, np.int64)
        return totals[offsets[1:]] - totals[offsets[:-1]]


def load_definition(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary_file`` is a tokenizer definition (JSON) of the lower-casing
    byte-level kind with word-end symbols; it is read where the job starts
    and sent to the tasks (its size is fixed by the vocabulary). Special
    strings inside a text count as one token each. Null or empty text has
    no bytes and no tokens. Other columns are ignored; repeated rows stay.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable(load_definition(vocabulary_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(table.value)
        for batch in slices(batches, text_col):
            texts = pc.fill_null(batch.column(text_col), "")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            n_tokens = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), n_bytes, n_tokens], [id_col, "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
