"""Secret scan: fixed credential formats, plus credential-context values that would be costly to guess."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from daypanel.llm.text import add_row_results

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")  # 20 characters and more
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words that announce a credential, up to the value after a colon, an equals sign, an arrow or "is".
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ -]?key|credentials?|auth(?:orization)?)["']?"""
    r"""(?:\s{0,4}(?:[:=]|=>|->)\s{0,4}|\s{1,4}is\s{1,4})(?:bearer\s|basic\s)?["'`]?""",
    re.I | re.A,
)
VALUE = re.compile(r"""[^\s"'`<>]*""", re.A)
CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "api", "credential", "auth")

#: Very common passwords and parts of them, most frequent first.
COMMON = (
    "password 123456 qwerty admin welcome letmein login abc123 monkey dragon master sunshine princess "
    "football baseball shadow superman batman trustno1 iloveyou hello freedom whatever starwars michael "
    "jordan hunter ranger summer winter spring autumn secret access flower cheese computer internet "
    "service server system test testing guest root user default changeme example sample demo temp "
    "public private office home family love money happy lucky angel tiger silver golden orange purple "
    "black white green blue red pass word key token none null true false your the my and for"
).split()
#: English, German, French and Spanish words, most frequent first.
WORDS = files(__package__).joinpath("common_words.txt").read_text("utf-8").split()
#: A word's place in both lists is the number of guesses that it takes.
RANK = {word: math.log10(rank + 2) for rank, word in enumerate(dict.fromkeys(COMMON + WORDS))}
LONGEST = max(map(len, RANK))
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {pair for row in KEYBOARD for line in (row, row[::-1]) for pair in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
MIN_GUESSES = 10.0  # as a power of ten
MIN_LENGTH = 8
RESULT = {"secrets": "array<struct<kind:string,start:int,end:int>>"}


def symbol_cost(c: str) -> float:
    return 1.0 if c.isdigit() else 1.415 if c.isalpha() else 1.52


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that the cheapest way to compose the value takes.

    Dynamic programming over its prefixes: each ends in a listed word, a date, a run of one
    character, a keyboard walk, or one more character tried by brute force. Linear in the
    value's length.
    """
    lower = value.lower()
    if len(lower) != len(value):  # a few letters change length in lower case
        lower = value
    best = [0.0] + [math.inf] * len(value)
    run = walk = 0  # where the current repeat and keyboard walk began
    dates = {m.end(): m.start() for m in DATE.finditer(value)}
    for i, c in enumerate(lower):
        end = i + 1
        if i and c != lower[i - 1]:
            run = i
        if i and (lower[i - 1], c) not in NEXT_KEYS:
            walk = i
        cost = best[i] + symbol_cost(c)
        for start in range(max(0, end - LONGEST), end - 1):
            if (rank := RANK.get(lower[start:end])) is not None:
                changed = 0.3 if value[start:end] != lower[start:end] else 0.0
                cost = min(cost, best[start] + rank + changed)
        if end in dates:
            cost = min(cost, best[dates[end]] + (2.0 if end - dates[end] == 4 else 4.5))
        if end - run >= 3:
            cost = min(cost, best[run] + symbol_cost(c) + math.log10(end - run))
        if end - walk >= 3:
            cost = min(cost, best[walk] + 1.7 + math.log10(end - walk))
        best[end] = cost
    return best[-1]


def secrets_in(text: str) -> list[dict]:
    """All findings of one text, by start and then in the order of the kinds."""
    lower, found = text.lower(), []
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    if any(name in lower for name in CONTEXT_NAMES):
        taken = sorted((start, end) for start, _, end, _ in found)
        at = covered = stop = end = 0
        for m in CONTEXT.finditer(text):  # a value can announce the next one: "credentials: password: ..."
            start = m.end()
            if start >= stop:
                stop = VALUE.match(text, start).end()
                end = start + len(text[start:stop].rstrip(".,;:!?)]}"))
            while at < len(taken) and taken[at][0] <= start:
                covered = max(covered, taken[at][1])
                at += 1
            if end - start >= MIN_LENGTH and end > covered and guess_cost(text[start:end]) >= MIN_GUESSES:
                found.append((start, 3, end, "guess"))
                covered = end
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) of each finding.

    Kinds: ``assign`` (a credential name set to a value of six characters and more), ``access``
    (access key ids), ``hex`` (24 hexadecimal digits and more) and ``guess``: a value that stands
    where a credential is announced and takes at least 10^10 guesses, unless another finding
    holds all of it; one that holds only a part stays beside it. A null or empty text has none. A column of ``docs`` named
    ``secrets`` is replaced.
    """

    def rows(texts: pa.Array) -> Iterator[tuple]:
        return ((secrets_in(t or ""),) for t in texts.to_pylist())

    return add_row_results(docs, text, RESULT, rows)
