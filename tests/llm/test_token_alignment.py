"""Aligned tokens against a plain comparison of all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from daypanel.llm.jobs import aligned_tokenizers
from daypanel.llm.token_alignment import align_tokens, byte_bpe, galloping_ranks, pair_counts, piece_bpe
from tests.llm.helpers import documents, odd_documents, prose

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_galloping_finds_the_same_ranks_as_binary_search():
    r = random.Random(1)
    for n, m in [(0, 5), (5, 0), (3, 400), (90, 100), (40, 40)]:
        drive, into = (sorted(r.sample(range(500), k)) for k in (n, m))
        assert galloping_ranks(drive, into) == [bisect_left(into, x) for x in drive]


def test_token_bytes_and_ids_are_those_of_the_vocabulary_files(folder):
    encode, token_bytes = byte_bpe(f"{folder}/{A_FILE}")
    plain = Tokenizer.from_file(f"{folder}/{A_FILE}")
    plain.encode_special_tokens = True
    texts = [prose(1, 300), " <|endoftext|> it's\t\té漢字 \U0001f600  x\n\n 123", " " * 20_000 + "end", "▁ a\x00b"]
    got = [encode(t) for t in texts]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [b"".join(token_bytes[i] for i in ids).decode() for ids in got] == texts


def brute_force(folder: str, texts: list[str | None]) -> list[tuple]:
    """Every pair of tokens of every text, compared by byte range."""
    a_model = Tokenizer.from_file(f"{folder}/{A_FILE}")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{B_FILE}")
    a_bytes, b_bytes = byte_bpe(f"{folder}/{A_FILE}")[1], piece_bpe(f"{folder}/{B_FILE}")[1]
    found, holders = [], defaultdict(set)
    for k, text in enumerate(texts):
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        spans = []
        for ids, known in ((a, a_bytes), (b, b_bytes)):
            at, side = 0, []
            for i in ids:
                side.append((i, at, at + len(known[i])))
                at += len(known[i])
            spans.append(side)
        whole = " " + (text or "")
        if any(b"".join(known[i] for i in ids) != whole.encode() for ids, known in ((a, a_bytes), (b, b_bytes))):
            spans = [[], []]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        for pair in links:
            holders[pair].add(k)
        cuts = [0, *sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})]
        groups = [[[i for i, s, e in side if lo <= s and e <= hi] for side in spans] for lo, hi in zip(cuts, cuts[1:])]
        found.append((len(spans[0]), len(spans[1]), groups, links))
    best = defaultdict(int)
    for (a, _), held in holders.items():
        best[a] = max(best[a], len(held))
    rows = []
    for k, (n_a, n_b, groups, links) in enumerate(found):
        counts = [len(holders[p]) for p in links]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        n_best = sum(n == best[a] for n, (a, _) in zip(counts, links))
        rows.append((k, n_a, n_b, len(groups), len(links), n_best, sum(counts), digest))
    return rows


def test_query_equals_brute_force(spark, tmp_path, folder):
    odd = [None, "", " ", "a▁b", "\x00", "Überraschung: 漢字 \U0001f600!", "don't  stop\n\n\tnow", "aaaaaaaaaaaa" * 9]
    texts = [*odd, *(prose(k % 9, 20 + k) for k in range(14)), "internationalization of tokenizers, misaligned"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = aligned_tokenizers(spark, str(tmp_path), folder).collect()
    assert sorted(tuple(r) for r in rows) == brute_force(folder, texts)


def test_odd_rows_and_empty_tables(spark, tmp_path, folder):
    files = (f"{folder}/{A_FILE}", f"{folder}/{B_FILE}")
    docs = odd_documents(spark).selectExpr("*", "1 as Groups", "2 as _aligned")
    aligned = align_tokens(docs, *files)
    assert aligned.columns == [*(c for c in docs.columns if c != "Groups"), "n_a", "n_b", "n_groups", "groups", "pairs", "times"]
    rows = aligned.collect()
    assert len(rows) == docs.count() and all(bool(r.groups) == bool(r.text) for r in rows)
    assert pair_counts(aligned).where("n_docs < 1").isEmpty()
    docs.limit(0).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_tokenizers(spark, str(tmp_path), folder).isEmpty()
