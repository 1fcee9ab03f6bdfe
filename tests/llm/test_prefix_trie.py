"""Conversation tries against one built in plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from daypanel.llm.prefix_trie import prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def test_trie_equals_a_plain_one(spark):
    r = random.Random(4)
    made = {c: [(r.choice("ua"), r.choice(["yes", "no way", ""])) for _ in range(r.randrange(7))] for c in range(70)}
    made |= {100: [("u", f"step {k}") for k in range(45)], 101: [("u", f"step {k}") for k in range(30)]}
    made |= {c: made[100] for c in range(200, 230)}
    rows = [(c, k, *t) for c, turns in made.items() for k, t in enumerate(turns)]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(made)


def test_deep_and_bushy_trees_sum_up(spark):
    r = random.Random(2)
    parents = {0: None} | {k: k - 1 if k < 60 or r.random() < 0.5 else r.randrange(k) for k in range(1, 400)}
    sums = dict.fromkeys(parents, 0)
    for k in parents:
        at = k
        while at is not None:
            sums[at], at = sums[at] + k, parents[at]
    tree = spark.createDataFrame([(k, p, k) for k, p in parents.items()], "id long, parent long, n long")
    assert dict(map(tuple, subtree_sums(tree, ["n"]).collect())) == sums


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "u", "first"), (None, 1, "u", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as id", "3 as words")
    want = plain_trie({1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first")]})
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == want
    assert prefix_trie(turns.limit(0)).isEmpty()
