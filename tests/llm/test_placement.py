"""Shards and packed sequences keep every row and their promises."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from daypanel.llm.jobs import pack_sequences
from daypanel.llm.packing import best_fit, pack
from daypanel.llm.shards import assign_shards, longest_first
from tests.llm.helpers import documents, odd_documents, prose


def test_longest_first_is_near_even():
    sizes = [(i, s) for i, s in enumerate([9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1, 1])]
    loads = Counter()
    for item, shard in longest_first(sizes, 4):
        loads[shard] += sizes[item][1]
    assert sorted(loads.values()) == [12, 12, 12, 12]


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [prose(i % 300, 40 + i % 90) for i in range(700)] + ["same text"] * 200 + [None, ""]
    rows = assign_shards(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by_text, slots, load = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        by_text[raw].add(r.shard)
        slots[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())


def test_best_fit_takes_the_tightest_bin_without_a_clash():
    r = random.Random(3)
    sizes = [r.randrange(1, 60) for _ in range(400)]
    sources = [r.choice(["a", "a", "b", "c", "d", None]) for _ in sizes]
    clusters = [r.randrange(150) for _ in sizes]
    got, bins = best_fit(sizes, sources, clusters, 100), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [
            (left, b)
            for b, (left, held) in enumerate(bins)
            if left >= sizes[i] and not any(x is not None and x in held for x in (sources[i], ("c", clusters[i])))
        ]
        b = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append((100, set()))
        bins[b] = (bins[b][0] - sizes[i], bins[b][1] | {sources[i], ("c", clusters[i])})
        assert got[i] == b


def test_packing_keeps_all_text_once_and_related_documents_apart(spark):
    texts = [prose(i % 80, 5 + i % 60) for i in range(200)] + ["é" * 1234, None, ""]
    rows = pack(documents(spark, texts), capacity=500).collect()
    parts, source = defaultdict(dict), lambda i: f"s{i % 3}"
    for r in rows:
        assert len(r.text) == r.n_chars <= 500
        assert len({source(p.doc_id) for p in r.pieces}) == len(r.pieces)
        for p in r.pieces:
            parts[p.doc_id][p.start] = r.text[p.offset : p.offset + p.length]
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in parts.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_near_copies_of_different_sources_are_packed_apart(spark, tmp_path):
    copies = [f"{prose(1, 200)} {last}" for last in ("one", "two", "three", "four")]
    texts = [*copies, *(prose(k, 100) for k in range(2, 12))]
    documents(spark, texts, [f"s{i}" for i in range(len(texts))]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = pack_sequences(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for r in rows for p in r.pieces) == list(range(len(texts)))
    assert all(sum(p.doc_id < len(copies) for p in r.pieces) <= 1 for r in rows)


def test_null_clusters_clash_with_nothing(spark):
    docs = documents(spark, ["a", "b", "c"], ["x", "y", "z"]).selectExpr("*", "cast(null as long) as cluster")
    assert pack(docs, cluster="cluster").count() == 1


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert assign_shards(docs).count() == docs.count() and assign_shards(docs.limit(0)).count() == 0
    packed = pack(docs)
    assert packed.selectExpr("explode(pieces) p").where("p.start = 0").count() == docs.count()
    assert pack(docs.limit(0)).count() == 0
