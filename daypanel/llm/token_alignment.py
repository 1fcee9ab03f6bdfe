"""Two tokenizers' tokens of the same texts, aligned where tokens of both end, and how the tokens pair up.

A user who moves a model, a vocabulary or stored token ids from one tokenizer to another needs to
know which tokens cover the same bytes, and which token of the new vocabulary a token of the old
one mostly meets.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_PER_BLOCK = 32_000_000
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{5000}")
ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "pairs": "array<long>", "times": "array<int>"}

Encoder = Callable[[str], list[int]]


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE in a tokenizers JSON file; ids follow the merges' order.

    Special tokens' strings in a text are ordinary text.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # bytes written as themselves
    hidden = [b for b in range(256) if b not in shown]  # written as the characters from 256 on
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["id"] for t in model["added_tokens"]}
    vocabulary = {i: bytes(map(byte_of.get, t)) for t, i in model["model"]["vocab"].items() if i not in special}
    ranks = {t: i for i, t in vocabulary.items()}
    encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    slower = Tokenizer.from_file(path)
    slower.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        """The faster library's word pattern runs out of stack on very long white space."""
        if LONG_SPACE.search(text):
            return slower.encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)

    return encode, [vocabulary.get(i, b"") for i in range(max([*vocabulary, *special]) + 1)]


@lru_cache(maxsize=4)
def piece_bpe(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a sentencepiece model, which puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)])
        if model.is_byte(i)
        else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return model.encode, pieces


def galloping_ranks(drive: list[int], into: list[int]) -> list[int]:
    """For each number of ``drive``, how many of ``into`` are smaller; both lists ascend.

    Each search starts where the last one ended: steps double until they pass the number, and
    a binary search settles its place within the last step.
    """
    ranks, low, n = [], 0, len(into)
    for number in drive:
        if low < n and into[low] < number:
            high, step = low + 1, 1
            while high < n and into[high] < number:
                low, high, step = high, high + step, step * 2
            low = high if high == low + 1 else bisect_left(into, number, low + 1, min(high, n))
        ranks.append(low)
    return ranks


def meet(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where two cuttings of the same bytes meet: (``a_cut``, ``b_cut``, ``a_link``, ``b_link``).

    The cuts hold how many tokens of a and of b end each group between common ends. The links
    are the positions of all pairs of tokens that share a byte.
    """
    if len(a_ends) > len(b_ends):
        b_cut, a_cut, b_link, a_link = meet(b_ends, a_ends)
        return a_cut, b_cut, a_link, b_link
    last = np.array(galloping_ranks(a_ends.tolist(), b_ends.tolist()), np.int64)
    common = b_ends[last] == a_ends  # the last ends are equal, so every rank is a position
    first = np.concatenate([[0], (last + common)[:-1]])
    width = last - first + 1
    a_link = np.repeat(np.arange(len(a_ends)), width)
    b_link = np.arange(len(a_link)) - np.repeat(np.cumsum(width) - width - first, width)
    return np.flatnonzero(common) + 1, last[common] + 1, a_link, b_link


def written_groups(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, decimals: np.ndarray) -> bytes:
    """The ids of each group as ``a1,a2|b1``, joined by semicolons; ``decimals`` has each id's digits."""
    a_sizes, b_sizes = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
    a_at = np.arange(len(a)) + np.repeat(b_cut - b_sizes, a_sizes)
    b_at = np.arange(len(b)) + np.repeat(a_cut, b_sizes)
    ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_at], ids[b_at] = a, b
    mark[a_at[a_cut - 1]], mark[b_at[b_cut - 1]] = ord("|"), ord(";")
    characters = np.column_stack([decimals[ids], mark])
    return characters[characters != 0].tobytes()[:-1]


def align_tokens(docs: DataFrame, byte_bpe_file: str, piece_bpe_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the tokens of both tokenizers for a space and the text, aligned by byte offsets.

    ``groups`` writes down the token ids of a (byte BPE) and b (pieces) between offsets where tokens
    of both end, as in ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b`` and ``n_groups`` count them. ``pairs``
    holds, ascending, each pair of ids whose tokens share a byte, as a's id times 2^32 plus b's, and
    ``times`` how often they do. Null and empty texts, and texts that either tokenizer doesn't give
    back byte by byte, have zeros, an empty string and empty lists. Columns of ``docs`` with these
    names (in either case) are replaced; the others pass through.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        encode_a, a_bytes = byte_bpe(byte_bpe_file)
        encode_b, b_bytes = piece_bpe(piece_bpe_file)
        a_size, b_size = (np.array([len(t) for t in v]) for v in (a_bytes, b_bytes))
        n_ids = max(len(a_bytes), len(b_bytes))
        decimals = np.arange(n_ids).astype(f"S{len(str(n_ids))}").view(np.uint8).reshape(n_ids, -1)
        counts, groups, pairs, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for content in texts:
            content = content.as_py() or ""
            raw = b" " + content.encode()
            a, b = encode_a(" " + content), encode_b(content)
            if not content or b"".join([a_bytes[i] for i in a]) != raw or b"".join([b_bytes[i] for i in b]) != raw:
                counts.append((0, 0, 0, 0))
                groups.append(b"")
                continue
            a, b = np.array(a), np.array(b)
            a_cut, b_cut, a_link, b_link = meet(np.cumsum(a_size[a]), np.cumsum(b_size[b]))
            groups.append(written_groups(a, b, a_cut, b_cut, decimals))
            pair, count = np.unique(a[a_link] << 32 | b[b_link], return_counts=True)
            pairs.append(pair)
            times.append(count.astype(np.int32))
            counts.append((len(a), len(b), len(a_cut), len(pair)))
        n_a, n_b, n_groups, n_pairs = np.array(counts, np.int64).reshape(-1, 4).T
        ends = pa.array(np.cumsum(np.concatenate([[0], n_pairs])), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(parts)) for parts in (pairs, times)]
        columns = [*(pa.array(n) for n in (n_a, n_b, n_groups)), pa.array(groups, pa.binary()).cast(pa.string()), *lists]
        return pa.StructArray.from_arrays(columns, list(ADDED))

    kind = "struct<" + ",".join(f"{n}:{t}" for n, t in ADDED.items()) + ">"
    aligned = F.arrow_udf(evaluate, kind).asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED]
    name = "_aligned"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    return docs.select(*kept, aligned(F.col(text)).alias(name)).select(*kept, *(f"{name}.{n}" for n in ADDED))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each pair of ids with the number of rows that link it: the table that maps one vocabulary to the other."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))


def with_pair_counts(aligned: DataFrame, blocks: int) -> DataFrame:
    """``aligned`` without its lists, with ``count_sum`` and ``n_best`` of each row.

    ``count_sum`` adds up, over all links of a text, how many texts link the same pair of ids;
    ``n_best`` counts the links whose pair is the most frequent of a's id, ties included.

    Rows are dealt by hash to ``blocks``. Each block asks only for the counts of the pairs it
    holds, so neither the whole table of counts nor a row for each link is ever in one place.
    ``aligned`` is read three times: store it first.
    """
    held = aligned.withColumn("_block", F.pmod(F.xxhash64(*aligned.columns), F.lit(blocks)))
    asked = held.select("_block", F.explode("pairs").alias("pair")).distinct()
    a_id = F.shiftright("pair", 32).alias("a_id")
    counts = pair_counts(aligned).withColumn("a_id", a_id)
    most = counts.groupBy("a_id").agg(F.max("n_docs").alias("most"))
    answers = asked.join(counts.join(most, "a_id"), "pair").select(F.col("_block").alias("_asked_by"), "pair", "n_docs", "most")
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times")]

    def looked_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pair, n_docs, most = (known[c].to_numpy() for c in ("pair", "n_docs", "most"))
        rows = rows.combine_chunks()
        lists = rows["pairs"].combine_chunks()
        times = pc.list_flatten(rows["times"]).to_numpy()
        at = np.searchsorted(pair, lists.flatten().to_numpy())
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])

        def per_row(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends]), pa.int64())

        found = rows.select([f.name for f in kept])
        found = found.append_column("n_best", per_row(times * (n_docs == most)[at]))
        return found.append_column("count_sum", per_row(times * n_docs[at]))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_best long", "count_sum long"])
    return held.groupBy("_block").cogroup(answers.groupBy("_asked_by")).applyInArrow(looked_up, schema)
