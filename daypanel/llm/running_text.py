"""Log probabilities of running text by logistic context mixing over the bits of a word code.

Frequent words have a prefix code by their frequency; the document's end and "a rarer word" are
symbols of it too. A text is coded symbol after symbol, and every bit is predicted by several
tables of bit counts, each under a hashed context of none to two preceding words. Weights that
a gate selects combine the predictions, and an adaptive map corrects the result. The tables have
the same size for every corpus, so that each task can hold them; in a large one, contexts share slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daypanel.llm.task_sums import summed_over_tasks
from daypanel.llm.text import sliced

ORDERS = 3  # contexts of 0 to 2 preceding words
SLOT_BITS = 19
SLOTS = ORDERS << SLOT_BITS
GATES = 16  # how often the contexts of one and of two words were seen, in four levels each
STEPS = 33  # of the correcting map
LEARNING_RATE = 0.3
TOKENS_PER_STEP = 1 << 14
SEEN = 1 << 32  # a slot counts its bits in the upper half of a number and those that were 1 in the lower
END, RARE, FIRST = 0, 1, 2  # symbols: a document's end, any rarer word, and the first of the frequent words
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def prefix_code(counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Huffman's code for symbols of the given counts: the bits of each, and how many they are."""
    heap = [(count, k) for k, count in enumerate(counts)]
    heapq.heapify(heap)
    above, n = {}, len(counts)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (n, 0), (n, 1)
        heapq.heappush(heap, (a + b, n))
        n += 1
    bits, lengths = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for node in range(n - 2, -1, -1):
        parent, side = above[node]
        bits[node], lengths[node] = bits[parent] * 2 + side, lengths[parent] + 1
    return bits[: len(counts)], lengths[: len(counts)]


@dataclass
class Symbols:
    """The frequent words and the code of all symbols."""

    words: pa.Array
    bits: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str], counts: list[int], ends: int, rarer: int) -> Symbols:
        return cls(pa.array(words, pa.string()), *prefix_code([ends + 1, rarer + 1, *counts]))

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The symbols of all texts in a row, the text that each is from, and the rarer words in order."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        flat, of = split.flatten(), pc.list_parent_indices(split)
        full = pc.greater(pc.binary_length(flat), 0)
        flat, of = flat.filter(full), of.filter(full).to_numpy()
        place = pc.index_in(flat, value_set=self.words)
        symbols = np.full(len(flat) + len(texts), END)
        symbols[np.arange(len(flat)) + of] = place.fill_null(RARE - FIRST).to_numpy() + FIRST
        docs = np.repeat(np.arange(len(texts)), np.bincount(of, minlength=len(texts)) + 1)
        return symbols, docs, flat.filter(place.is_null())


def contexts_of(symbols: np.ndarray) -> np.ndarray:
    """By order, a hash of the symbols before each one, up to the start of its document."""
    found = np.zeros((ORDERS, len(symbols)), np.uint64)
    before = symbols
    for order in range(1, ORDERS):
        shifted = np.concatenate([[END], before[:-1]])
        before = shifted if order == 1 else np.where(before == END, END, shifted)
        found[order] = (found[order - 1] + before.astype(np.uint64) + np.uint64(order)) * SPREAD
    return found


def level(times: np.ndarray) -> np.ndarray:
    return (times > 0).view(np.uint8) + (times > 3) + (times > 30)


def starting_weights() -> np.ndarray:
    """Every prediction from a context seen before counts, longer contexts more."""
    gate = np.arange(GATES)
    seen = np.stack([np.ones(GATES), gate // 4 > 0, gate % 4 > 0], axis=1) * [1, 2, 3]
    return (seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)


@dataclass
class TextModel:
    """Bits seen and bits that were 1 by hashed context, mixing weights by gate, and the correcting map."""

    counts: np.ndarray
    weights: np.ndarray
    map: np.ndarray  # by gate and step: bits, and those that were 1

    @classmethod
    def new(cls) -> TextModel:
        return cls(np.zeros(SLOTS, np.int64), starting_weights(), np.zeros((2, GATES * STEPS), np.float32))

    def flat(self) -> np.ndarray:
        parts = self.counts // SEEN, self.counts % SEEN, self.weights.ravel(), self.map.ravel()
        return np.concatenate([part.astype(np.float32) for part in parts])

    @classmethod
    def of(cls, flat: np.ndarray) -> TextModel:
        times, ones, weights, seen = np.split(flat, np.cumsum([SLOTS, SLOTS, GATES * ORDERS]))
        return cls(times.astype(np.int64) * SEEN + ones.astype(np.int64), weights.reshape(GATES, ORDERS), seen.reshape(2, -1))

    @cached_property
    def odds(self) -> np.ndarray:
        return read_slots(self.counts)[1]

    @cached_property
    def levels(self) -> np.ndarray:
        return read_slots(self.counts)[0]

    @cached_property
    def true_shares(self) -> np.ndarray:
        """By gate and step of the map: the probability of a 1, averaged with how often it came true."""
        p = 1 / (1 + np.exp(-(np.arange(GATES * STEPS) % STEPS - (STEPS - 1) / 2) * (24 / (STEPS - 1))))
        return ((self.map[1] + 8 * p) / (self.map[0] + 8)).astype(np.float32)

    def learn(self, code: Symbols, symbols: np.ndarray, contexts: np.ndarray) -> None:
        """Predicts every bit, then moves weights, map and counts towards what came."""
        for _, slots, bits in bit_planes(code, symbols, contexts):
            levels, odds = read_slots(self.counts.take(slots))
            gates = gate_of(levels)
            mixed = mix(odds, self.weights, gates)
            error = bits - 1 / (1 + np.exp(-mixed))
            at = gates * STEPS + map_step(mixed)
            self.map[0] += np.bincount(at, minlength=GATES * STEPS)
            self.map[1] += np.bincount(at, bits, GATES * STEPS)
            uses = np.maximum(np.bincount(gates, minlength=GATES), 100)
            came = bits.astype(np.int64) + SEEN
            for k in range(ORDERS):
                self.weights[:, k] += LEARNING_RATE * np.bincount(gates, error * odds[k], GATES) / uses
                np.add.at(self.counts, slots[k], came)

    def probabilities(self, code: Symbols, symbols: np.ndarray) -> np.ndarray:
        """The probability of each symbol after those before it in its document."""
        contexts, found = contexts_of(symbols), np.ones(len(symbols))
        for k in range(0, len(symbols), TOKENS_PER_STEP):
            part = slice(k, k + TOKENS_PER_STEP)
            for at, slots, bits in bit_planes(code, symbols[part], contexts[:, part]):
                gates = gate_of(self.levels.take(slots))
                mixed = mix(self.odds.take(slots), self.weights, gates)
                p = (1 / (1 + np.exp(-mixed)) + self.true_shares[gates * STEPS + map_step(mixed)]) / 2
                found[k + at] *= np.clip(np.abs(1 - bits - p), 1e-5, 1 - 1e-5)
        return found


def read_slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often contexts were seen, as levels, and their log odds of a 1."""
    times, ones = (counts >> 32).astype(np.float32), (counts & (SEEN - 1)).astype(np.float32)
    return level(times), np.log((ones + np.float32(0.4)) / (times - ones + np.float32(0.4)))


def gate_of(levels: np.ndarray) -> np.ndarray:
    return (levels[1] * 4 + levels[2]).astype(np.int64)


def mix(odds: np.ndarray, weights: np.ndarray, gates: np.ndarray) -> np.ndarray:
    return np.clip(sum(odds[k] * weights[:, k].take(gates) for k in range(ORDERS)), -12, 12)


def map_step(mixed: np.ndarray) -> np.ndarray:
    return ((mixed + np.float32(12)) * np.float32((STEPS - 1) / 24) + np.float32(0.5)).astype(np.int64)


def bit_planes(
    code: Symbols, symbols: np.ndarray, contexts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First bits of all symbols, then second bits, and so on: symbols that have one, table slots by order, the bits."""
    lengths = code.lengths[symbols]
    at = np.argsort(-lengths, kind="stable")  # so that the symbols with a further bit come first
    bits, left, contexts = code.bits[symbols][at], lengths[at], contexts[:, at]
    ending = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    first = (np.arange(ORDERS) << SLOT_BITS)[:, None]
    for depth, n in enumerate(ending[1:]):
        shift = left[:n] - depth
        node = ((bits[:n] >> shift) | (1 << depth)).astype(np.uint64)
        slots = ((contexts[:, :n] + node) * SPREAD >> np.uint64(64 - SLOT_BITS)).view(np.int64) + first
        yield at[:n], slots, (bits[:n] >> (shift - 1) & 1).astype(np.float32)


def fit_text(texts: DataFrame, code: Symbols) -> TextModel:
    """The model learnt from all texts in order: each task reads its own, then counts add up and weights average."""

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model, tasks = TextModel.new(), 0
        for part in (part for batch in batches for part in sliced(batch, 2048)):
            symbols, _, _ = code.read(part.column(0))
            contexts = contexts_of(symbols)
            for k in range(0, len(symbols), TOKENS_PER_STEP):
                step = slice(k, k + TOKENS_PER_STEP)
                model.learn(code, symbols[step], contexts[:, step])
            tasks = 1
        return np.concatenate([model.flat() * np.float32(tasks), np.array([tasks], np.float32)])

    total = summed_over_tasks(texts, learn, len(TextModel.new().flat()) + 1, np.float32)
    if not total[-1]:
        return TextModel.new()
    model = TextModel.of(total[:-1])
    model.weights = np.round(model.weights / total[-1], 4)
    return model
