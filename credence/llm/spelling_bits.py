"""Chance of words, bit by bit, from hashed-context predictors mixed in the logistic domain.

Each predictor sees a part of what comes before a bit and tells the log odds of
a one from the bits that followed that context in the training texts. A weighted
sum of these, squashed, is the mixed chance. A last stage refines it: it has
learned how often a one really came when the mix gave such a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from credence.llm.hashing import GOLDEN, mix

# What each predictor sees: how many bytes of the word before the one that it
# predicts (0: all of them), and whether also the text's kind.
PREDICTORS = ((1, True), (2, True), (3, False), (5, False), (0, False), (0, True))
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
# Weights depend on how often the last predictors' contexts were seen, told by these limits.
TRUSTED = (4, 5)
LIMITS = np.array([0.5, 3, 16, 128], dtype=np.float32)
GATES = (len(LIMITS) + 1) ** len(TRUSTED)
NODES = 17 * 16
LEVELS = 33  # Of the mixed log odds, half a unit apart, in the last stage.
BYTES_AT_ONCE = 1 << 13
DOUBT = 0.1  # Added to the zeros and ones that a slot has seen.


@dataclass
class Tables:
    """What the predictors tell, by predictor and slot: log odds of a one (if the bit is 0, if it is 1), and how far a trusted context is known."""

    odds: np.ndarray
    known: np.ndarray


@dataclass
class Window:
    """All bits of some bytes, the most significant ones first."""

    word: np.ndarray
    bits: np.ndarray
    nodes: np.ndarray  # A number for the bits already known of a byte.
    slots: list[np.ndarray]


class Spellings:
    """The bytes of some words, each closed by a space, given the kind of text that each comes from."""

    def __init__(self, words: pa.Array, kinds: np.ndarray):
        closed = pc.binary_join_element_wise(words.cast(pa.large_string()), *(pa.scalar(end, pa.large_string()) for end in ("", " ")))
        offsets = np.frombuffer(closed.buffers()[1], dtype=np.int64)[: len(words) + 1]
        self.data = np.frombuffer(closed.buffers()[2], dtype=np.uint8)[: offsets[-1]]
        self.starts, self.kinds = offsets[:-1], kinds.astype(np.uint64)
        lengths = np.diff(offsets)
        self.word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        self.place = (np.arange(len(self.data)) - self.starts[self.word]).astype(np.int32)
        # Sums that wrap around: a hash of all bytes of the word before each one.
        terms = np.cumprod(np.full(lengths.max(initial=0), GOLDEN))[self.place] * (self.data + np.uint64(1))
        total = np.cumsum(terms) - terms
        self.so_far = total - total[self.starts][self.word]

    def windows(self) -> Iterator[Window]:
        for start in range(0, len(self.data), BYTES_AT_ONCE):
            yield self._window(np.arange(start, min(start + BYTES_AT_ONCE, len(self.data))))

    def _window(self, at: np.ndarray) -> Window:
        data, word, place = self.data[at], self.word[at], self.place[at]
        # The bits known of each half of a byte, with a leading one, choose among the 16 slots of a context.
        high, low = data >> 4, data & 15
        node = np.stack([(half | 16) >> (4 - k) for half in (high, low) for k in range(4)], axis=1).astype(np.int64)
        half = np.stack([np.zeros(len(at), np.uint32), (high + np.uint32(1)) * np.uint32(0x9E3779B1)], axis=1)
        seen = [self.so_far[at]]
        for order in range(1, max(order for order, _ in PREDICTORS) + 1):
            byte = np.where(place >= order, self.data[at - order], 0).astype(np.uint64)
            seen.append((seen[-1] if order > 1 else np.uint64(0)) * np.uint64(256) + byte)
        slots = []
        for number, (order, with_kind) in enumerate(PREDICTORS):
            context = seen[order] + GOLDEN * np.full(1, number + 1, dtype=np.uint64)
            if with_kind:
                context = context + (self.kinds[word] << np.uint64(40))
            hashed = ((mix(context) >> np.uint64(32)).astype(np.uint32)[:, None] ^ half) * np.uint32(0x85EBCA6B)
            first = (hashed >> np.uint32(36 - SLOT_BITS)).astype(np.int64) * 16
            slots.append((np.repeat(first, 4, axis=1) + node).ravel())
        cells = node + np.where(np.arange(8) < 4, 0, 16 + 16 * high.astype(np.int64)[:, None])
        return Window(word, np.unpackbits(data), cells.ravel(), slots)


def tables(seen: np.ndarray, own: int) -> Tables:
    """From the zeros and ones (last axis) that each predictor's slots have seen.

    ``own`` is how often a word to be judged is to be taken out of the counts
    again, so that learning sees each word as if it came once more.
    """
    odds = np.empty(seen.shape, dtype=np.float16)
    for table, (zeros, ones) in zip(odds, np.moveaxis(seen, 2, 1)):
        for bit in (0, 1):
            table[:, bit] = np.log((np.maximum(ones - own * bit, 0) + DOUBT) / (np.maximum(zeros - own * (1 - bit), 0) + DOUBT))
    known = np.stack([np.searchsorted(LIMITS, seen[k].sum(axis=1) - own).astype(np.uint8) for k in TRUSTED])
    return Tables(odds, known)


def start_weights() -> np.ndarray:
    """By predictor and gate."""
    return np.full((len(PREDICTORS), GATES), 0.3, dtype=np.float32)


def mixed(window: Window, told: Tables, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each predictor's log odds, the gate that sets their weights, and the weighted sum."""
    gates = np.zeros(len(window.bits), dtype=np.uint8)
    for k, known in zip(TRUSTED, told.known):
        gates = gates * np.uint8(len(LIMITS) + 1) + known[window.slots[k]]
    inputs = np.stack([odds.reshape(-1)[slots * 2 + window.bits] for odds, slots in zip(told.odds, window.slots)]).astype(np.float32)
    total = sum(row * weight[gates] for row, weight in zip(inputs, weights))
    return inputs, gates, np.clip(total, -7.99, 7.99)


def squash(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def count(seen: np.ndarray, words: Spellings, times: np.ndarray) -> None:
    """Add the zeros and ones of words that came ``times`` times to ``seen`` (predictor, slot, bit)."""
    for window in words.windows():
        n = np.repeat(times[window.word].astype(np.float32), 8)
        for table, slots in zip(seen, window.slots):
            np.add.at(table.reshape(-1), slots * 2 + window.bits, n)


class Learner:
    """Learns online how to weigh the predictors, and what came of the mixed chances."""

    def __init__(self):
        self.weights = start_weights()
        # How sharply the bits read so far set the weights of each gate.
        self.sharpness = np.tile(100 * np.eye(len(PREDICTORS)), (GATES, 1, 1))
        # Bits, and ones among them, by the known bits of the byte and the level of the mixed log odds.
        self.outcomes = np.zeros((2, NODES * LEVELS))

    def read(self, words: Spellings, times: np.ndarray, told: Tables) -> None:
        """Learn from words that came ``times`` times; ``told`` leaves out one of these."""
        for window in words.windows():
            n = np.repeat(times[window.word].astype(np.float32), 8)
            inputs, gates, total = mixed(window, told, self.weights)
            cell = window.nodes * LEVELS + np.rint(total * 2 + 16).astype(np.int64)
            self.outcomes[0] += np.bincount(cell, weights=n, minlength=NODES * LEVELS)
            self.outcomes[1] += np.bincount(cell, weights=n * window.bits, minlength=NODES * LEVELS)
            # An online Newton step against the errors of the bits; large errors shorten it, so that no frequent word leads it astray.
            one, order = squash(total), np.argsort(gates, kind="stable")
            error = window.bits - one
            inputs, spread, error = inputs[:, order], (np.maximum(one * (1 - one), error**2) * n)[order], (error * n)[order]
            ends = np.cumsum(np.bincount(gates, minlength=GATES))
            for gate, (start, end) in enumerate(zip([0, *ends], ends)):
                if end > start:
                    x = inputs[:, start:end]
                    self.sharpness[gate] += (x * spread[start:end]) @ x.T
                    self.weights[:, gate] += np.linalg.solve(self.sharpness[gate], x @ error[start:end])

    def sums(self) -> np.ndarray:
        """What was learned, in a form that can be added up over learners."""
        pulls = np.einsum("gkl,lg->gk", self.sharpness, self.weights)
        return np.concatenate([self.sharpness.ravel(), pulls.ravel(), self.outcomes.ravel()])


def combined(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights, and chances of a one by cell of the last stage, from the added ``sums`` of all learners.

    A learner counts for the weights of a gate as far as its bits told them. A
    cell without outcomes keeps the mixed chance.
    """
    if not len(sums):
        sums = Learner().sums()
    k = len(PREDICTORS)
    sharpness, pulls, outcomes = np.split(sums, [GATES * k * k, GATES * k * (k + 1)])
    weights = np.linalg.solve(sharpness.reshape(GATES, k, k), pulls.reshape(GATES, k, 1))[:, :, 0].T
    bits, ones = outcomes.reshape(2, -1)
    given = np.tile(squash((np.arange(LEVELS) - 16) / 2), NODES)
    return weights.astype(np.float32), ((ones + 20 * given) / (bits + 20)).astype(np.float32)


def log10_chances(words: Spellings, told: Tables, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """log10 of the chance of each word; the chances of all words add up to 1 at most."""
    chances = np.zeros(len(words.starts))
    for window in words.windows():
        _, _, total = mixed(window, told, weights)
        level = total * 2 + 16
        low = level.astype(np.int64)
        cell, share = window.nodes * LEVELS + low, level - low
        one = (squash(total) + refined[cell] * (1 - share) + refined[cell + 1] * share) / 2
        per_byte = np.log10(np.where(window.bits == 1, one, 1 - one)).reshape(-1, 8).sum(axis=1)
        first = window.word[0]
        chances[first : window.word[-1] + 1] += np.bincount(window.word - first, weights=per_byte)
    return chances
