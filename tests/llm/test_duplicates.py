"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

from daypanel.llm.components import connected_components
from daypanel.llm.likely_copies import likely_copies
from daypanel.llm.near_duplicates import near_duplicate_components
from daypanel.llm.repeats import find_repeats
from daypanel.llm.suffix_arrays import common_prefixes, suffix_array
from tests.llm.helpers import documents, odd_documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    r, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
    return " ".join(words)


def mixed_texts() -> list[str | None]:
    base, passage = prose(1, 150), prose(2, 60)
    texts = [edited(base, k % 6, k) for k in range(60)]
    texts += [f"{prose(100 + k, 90)} {passage} {prose(300 + k, 40)}" for k in range(40)]
    texts += [prose(500 + k, 3 + k) for k in range(12)] + ["a b c", "A  b\nC", "", " ", None, None]
    texts += [base.upper(), "tick tock " * 200, "tick tock " * 150, "x" * 700, "é" * 90, passage]
    return texts


def test_components_match_all_pairs(spark):
    texts = mixed_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    got = {r.doc_id: r for r in near_duplicate_components(documents(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(s), component[i]) for i, s in enumerate(sets)
    }


def test_likely_copies_find_edited_copies_and_leave_other_texts_alone(spark):
    base, other = prose(1, 150), prose(2, 80)
    texts = [edited(base, k % 4, k) for k in range(40)] + [prose(100 + k, 90) for k in range(20)] + [other, other, "", None]
    docs = documents(spark, texts)
    got = {r.id: r.component for r in likely_copies(docs).collect()}
    assert got == {i: 0 for i in range(40)} | {60: 60, 61: 60}
    assert likely_copies(docs.limit(0)).count() == 0


def test_long_chains_and_stars_end_in_one_component(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {100 + i: 100 for i in range(40)}


def test_suffix_arrays_are_sorted():
    for data in (b"banana", b"", b"a", b"ab" * 300, b"\0\0\1\0" * 40, prose(4, 300).encode()):
        order = suffix_array(data).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])
        shared = common_prefixes(data, suffix_array(data)).tolist()
        for k in range(1, len(order)):
            a, b, n = data[order[k - 1] :], data[order[k] :], shared[k]
            assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1]


def brute_force(texts: list[str | None]) -> list[bytes]:
    seen: set[bytes] = set()
    kept = []
    for text in texts:
        data = (text or "").encode()
        keep = bytearray(b"\1" * len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                keep[k : k + 100] = bytes(100)
            seen.add(data[k : k + 100])
        kept.append(bytes(b for b, k in zip(data, keep) if k))
    return kept


def test_repeats_match_all_strings(spark, monkeypatch):
    texts = mixed_texts()
    want = brute_force(texts)
    for shard_bytes in (1_000_000, 3_000):
        monkeypatch.setattr("daypanel.llm.repeats.SHARD_BYTES", shard_bytes)
        rows = find_repeats(documents(spark, texts).repartition(5)).collect()
        assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(want))
        assert all(sum(s.end - s.start for s in r.removed) + len(r.kept) == len(r.text.encode()) for r in rows)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    for apply in (near_duplicate_components, find_repeats):
        assert apply(docs).count() == docs.count()
        assert apply(docs.limit(0)).count() == 0
    rows = near_duplicate_components(docs).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(i, i) for i in (None, 1, 2, 3, 5, 6, 7)}
