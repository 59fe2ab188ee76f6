"""64-bit hashes of words and word runs as numpy arrays; equal on every machine and in every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """One hash per word; each distinct word is hashed once."""
    encoded = words.dictionary_encode()
    if not len(encoded.dictionary):
        return np.zeros(0, dtype=np.uint64)
    distinct = hash_array(encoded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return distinct[encoded.indices.to_numpy()]


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, and the text each run belongs to.

    A text with fewer words, but at least one, counts as a single run.
    """
    n_words = np.diff(offsets)
    runs = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(n_words)), runs)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    start, left = offsets[:-1][owner] + within, n_words[owner] - within
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    value = np.zeros(len(owner), dtype=np.uint64)
    for k in range(width):
        value = mix(value * GOLDEN + np.where(k < left, padded[start + k], np.uint64(k + 1)))
    return value, owner
