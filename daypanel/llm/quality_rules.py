"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left of the document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from daypanel.llm.text import LOWER_ASCII, add_row_results, utf8

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b":", b";", b'"', b"'", b")", "…".encode(), "”".encode(), "»".encode(), "。".encode())
SEPARATORS = {b"|", b">", b"<", b"/", "»".encode(), "›".encode(), "•".encode(), "·".encode()}
BOILERPLATE = (
    b"all rights reserved",
    b"accept cookies",
    b"cookie policy",
    b"privacy policy",
    b"terms of use",
    b"terms of service",
    b"enable javascript",
    b"lorem ipsum",
    b"click here",
    b"subscribe to our newsletter",
)
BOILERPLATE_WORDS = {phrase: len(phrase.split()) for phrase in BOILERPLATE}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.5
RESULT = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept_share": "double",
    "clean_text": "string",
    "kept": "boolean",
}


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs at least twice, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = reach = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def line_fails(words: list[bytes], line: bytes) -> bool:
    """True for navigation bars, symbol litter, shouting, short unfinished fragments, and lines of which
    boilerplate phrases make up a third of the words or more."""
    if sum(w in SEPARATORS for w in words) * 5 > len(words):
        return True
    if (len(line) - len(line.translate(None, SYMBOLS))) * 4 > len(words):
        return True
    lower = line.translate(LOWER_ASCII)
    if len(words) >= 5 and sum(a != b for a, b in zip(line, lower)) * 2 > len(line):
        return True
    if sum(lower.count(phrase) * n for phrase, n in BOILERPLATE_WORDS.items()) * 3 >= len(words):
        return True
    return len(words) < 5 and not line.rstrip().endswith(SENTENCE_ENDS)


def judge(text: bytes) -> tuple:
    words = text.split()
    n, seen, duplicates, kept, kept_words = len(words), set(), 0, [], 0
    for line in text.split(b"\n"):
        tokens = line.split()
        if not tokens:
            kept.append(line)
            continue
        repeated = line in seen
        duplicates += repeated
        seen.add(line)
        if not repeated and not line_fails(tokens, line):
            kept.append(line)
            kept_words += len(tokens)
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    share = kept_words / n if n else 0.0
    return (
        n,
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        duplicates,
        repeats,
        failed,
        share,
        b"\n".join(kept).decode(),
        not failed and share >= MIN_KEPT_SHARE,
    )


def apply_quality_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with line-level findings, the text without its failing lines, and a verdict.

    Every line is judged first: repeats of an earlier line, navigation, symbol litter, shouting,
    lines made up of boilerplate phrases for a third or more, and short fragments without an end
    mark fail and leave ``clean_text``.
    A document is ``kept`` if it has at least 50 words, no more than half of them in repeated
    three-word windows, and at least half of them on surviving lines. Words are runs of anything
    but ASCII white space. A null or empty text has no words and is not kept. Columns of
    ``docs`` named like a result column are replaced.
    """

    def rows(texts: pa.Array) -> Iterator[tuple]:
        return map(judge, utf8(texts))

    return add_row_results(docs, text, RESULT, rows)
