"""Source mixtures against a plain calculation."""

from __future__ import annotations

import re
from collections import defaultdict

from daypanel.llm.jobs import mixed_sources
from daypanel.llm.mixing import mix_sources, mixed_texts, repeating_weights
from tests.llm.helpers import documents, odd_documents, prose


def plain_targets(sizes: dict, weights: dict, most: int) -> dict:
    """Shares by weight; whoever is above the limit gives back what is too much, until nobody is."""
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        weight = sum(w for s, w in weights.items() if s not in full)
        shares = {s: left * w / weight for s, w in weights.items() if s not in full}
        over = {s: most * sizes[s] for s, t in shares.items() if t > most * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_targets_and_budgets_are_exact(spark, tmp_path):
    texts = [prose(k, 3 + k % 40) for k in range(400)]
    sources = ["big" if k % 3 else "Zoo" if k % 2 else "tiny" if k % 12 == 0 else None if k % 5 == 0 else "é" for k in range(400)]
    documents(spark, texts, sources).write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(rows) == sorted(mixed_sources(spark, str(tmp_path)).collect())
    sizes, taken, found = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split()) and r.taken <= 3 * r["size"]
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
        found[sources[r.doc_id]] = r.target
    order = sorted((s for s in sizes if s), key=lambda s: s) + [None]
    want = plain_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    assert all(abs(found[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert all(r.source_size == sizes[sources[r.doc_id]] for r in rows) and want["tiny"] == 3 * sizes["tiny"]


def test_the_mixture_holds_as_many_words_as_taken(spark):
    docs = documents(spark, [prose(k, 5 + k) for k in range(60)], ["a"] * 50 + ["b"] * 10)
    mixed = mix_sources(docs, repeating_weights(docs, (1, 4)))
    want = {r.doc_id: (r.taken, r.text) for r in mixed.collect() if r.taken}
    got = defaultdict(list)
    for r in mixed_texts(mixed).orderBy("repeat").collect():
        got[r.doc_id].append(r.text)
    assert {k: sum(len(re.findall(r"\S+", t)) for t in v) for k, v in got.items()} == {k: n for k, (n, _) in want.items()}
    assert all(want[k][1].startswith(t) for k, v in got.items() for t in v)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).selectExpr("*", "1 as Taken", "2 as name", "3 as cut")
    mixed = mix_sources(docs, repeating_weights(docs, (1, 2, 3)))
    assert mixed.columns == [*(c for c in docs.columns if c not in ("size", "Taken")), "size", "source_size", "target", "taken"]
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    assert len({r.taken for r in rows if r.doc_id == 5}) == 1
    for none in (docs.limit(0), docs.where("text is null")):
        assert sum(r.taken for r in mix_sources(none, repeating_weights(none, (1,))).collect()) == 0
