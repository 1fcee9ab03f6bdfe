"""Word and shingle hashes of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from daypanel.llm.text import LOWER_ASCII

SHINGLE_WORDS = 5
CHUNK_BYTES = 400_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
PLACES = np.array([pow(BASE, 3 * k + 7, 2**64) for k in range(SHINGLE_WORDS)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """64-bit hashes of the white-space separated words of texts, ASCII letters in lower case."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one more entry at the end)."""
        joined = b"\n".join(texts).translate(LOWER_ASCII) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        if len(self.up) < len(data):
            self.up, self.down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
        edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(LETTERS[data] * self.up[: len(data)])
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        words = mixed((sums[ends - 1] - before) * self.down[starts] + (ends - starts).astype(np.uint64))
        firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
        return words, np.searchsorted(starts, firsts)


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= CHUNK_BYTES:
            yield part
            part, held = [], 0
    if part:
        yield part


def shingle_sets(texts: list[bytes], hasher: WordHasher) -> Iterator[np.ndarray]:
    """The distinct five-word shingles of each text, sorted; of fewer words, all of them as one."""
    for part in chunks(texts):
        words, firsts = hasher(part)
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = mixed(sum((words[k : n + k] * PLACES[k] for k in range(SHINGLE_WORDS)), np.zeros(n, np.uint64)))
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                short = (words[a:b] * PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mixed(np.full(min(1, b - a), short, np.uint64))
