"""Benchmark decontamination with one Aho-Corasick automaton over normalised benchmark passages."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.text import add_row_results, utf8

WINDOW_WORDS = 10
BLOCK_CHARS = 4_000_000  # benchmark characters held in one automaton
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")
FOUND = {"n_words": "long", "hits": "array<struct<start:int,end:int>>", "n_hit": "long", "items": "array<string>"}


def item_windows(text: str | None) -> set[str]:
    """Each run of ten words of an item, or the whole item if it is shorter, framed by spaces."""
    words = (text or "").encode().translate(NORMAL).split()
    last = max(1, len(words) - WINDOW_WORDS + 1) if words else 0
    return {f" {b' '.join(words[i : i + WINDOW_WORDS]).decode('latin-1')} " for i in range(last)}


def automaton_of(items: list[tuple[str, str | None]]) -> ahocorasick.Automaton | None:
    """The automaton of all windows; a window's value is its length and the items having it."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        for window in item_windows(text):
            owners.setdefault(window, set()).add(item)
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for window, of in owners.items():
        found.add_word(window, (len(window), tuple(of)))
    found.make_automaton()
    return found


def matched_runs(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Matches merged where they share words; each run reaches from one space to another."""
    runs: list[list[int]] = []
    for start, end in sorted(matches):
        if runs and start < runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def located(text: bytes, flat: bytes, joined: str, runs: list[list[int]]) -> tuple[list[dict], int]:
    """The runs as spans of the original text in code points, and the number of words in them."""
    places = [m.span() for m in WORD.finditer(flat)]
    spans, hit, at, first, chars, seen = [], 0, 0, 0, 0, 0
    for start, end in runs:
        first += joined.count(" ", at, start)
        at, count = start, joined.count(" ", start, end)
        hit += count
        offsets = []
        for place in (places[first][0], places[first + count - 1][1]):
            chars += len(text[seen:place].decode())
            seen = place
            offsets.append(chars)
        spans.append({"start": offsets[0], "end": offsets[1]})
    return spans, hit


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Texts and items are compared as words: ASCII letters in lower case, digits and all
    non-ASCII characters, anything else separating. A passage is ten words in a row of an item,
    or a whole item of fewer. Adds ``n_words``, ``hits`` (spans of the original text, in code
    points), ``n_hit`` (words inside them) and ``items`` (ids as strings, sorted). A null or
    empty text has no words; an item without words, or a null id, matches nothing. Columns of
    ``docs`` with these names are replaced.

    The automaton lives in every task, so its size is bounded: a benchmark of over
    ``BLOCK_CHARS`` characters is split, and each batch of texts is scanned with one part
    after the other.
    """
    context = docs.sparkSession.sparkContext
    named = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    parts, part, held = [], [], 0
    for row in named.where("item is not null and text is not null").distinct().toLocalIterator():
        part.append((row["item"], row["text"]))
        held += len(row["text"])
        if held >= BLOCK_CHARS:
            parts.append(context.broadcast(part))
            part, held = [], 0
    parts.append(context.broadcast(part))
    built: dict[int, ahocorasick.Automaton | None] = {}

    def rows(texts: pa.Array) -> Iterator[tuple]:
        originals = utf8(texts)
        # Word lists take many times the memory of their text, so only one exists at a time.
        joined, n_words = [], []
        for original in originals:
            words = original.translate(NORMAL).split()
            n_words.append(len(words))
            joined.append(f" {b' '.join(words).decode('latin-1')} ")
        matches: list[list[tuple[int, int]]] = [[] for _ in joined]
        items: list[set[str]] = [set() for _ in joined]
        for k, part in enumerate(parts):
            if k not in built:
                built.clear()
                built[k] = automaton_of(part.value)
            if built[k] is None:
                continue
            for i, line in enumerate(joined):
                for end, (length, of) in built[k].iter(line):
                    matches[i].append((end + 1 - length, end))
                    items[i].update(of)
        for i, found in enumerate(matches):
            flat = originals[i].translate(NORMAL) if found else b""
            spans, hit = located(originals[i], flat, joined[i], matched_runs(found)) if found else ([], 0)
            yield n_words[i], spans, hit, sorted(items[i])

    return add_row_results(docs, text, FOUND, rows)
