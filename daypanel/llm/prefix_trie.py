"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Conversations sampled from one another, or branched by retries and edits, repeat their first
turns. Their trie shows where they part and how many tokens need encoding only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.mixing import n_words
from daypanel.llm.running_totals import ranged, with_running


def fold_chains(tree: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Compress: takes every chain of nodes with one child each out of ``tree``; (tree, folded).

    The node below a chain hangs from the node above it. ``folded`` has, for each node taken out,
    the node ``below`` its chain and what the chain adds from it down to there. Pointers double
    their reach in every round.
    """
    only = tree.groupBy("parent").agg(F.count("*").alias("n"), F.first("id").alias("below"), *(F.first(f"up_{v}").alias(f"below_{v}") for v in values))
    inner = tree.where("parent is not null").alias("t").join(only.where("n = 1").alias("o"), F.col("t.id") == F.col("o.parent"))
    chains = inner.select("t.id", "o.below", *((F.col(f"t.{v}") + F.col(f"below_{v}")).alias(v) for v in values)).checkpoint()
    folded = chains
    while True:
        further = folded.select(F.col("id").alias("below"), F.col("below").alias("next"), *(F.col(v).alias(f"next_{v}") for v in values))
        folded = (
            folded.join(further, "below", "left")
            .select(
                "id",
                F.coalesce("next", "below").alias("below"),
                *((F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values),
                F.col("next").isNotNull().alias("moved"),
            )
            .checkpoint()
        )
        if folded.where("moved").isEmpty():
            break
    folded = folded.drop("moved")
    held = chains.select(F.col("id").alias("parent"))
    tops = tree.join(held, "parent", "left_semi").select("id")  # nodes inside a chain or right below one
    tops = tree.join(folded.withColumnsRenamed({v: f"chain_{v}" for v in values}), "id").join(tops, "id", "left_anti")
    lifted = tops.select(
        F.col("below").alias("id"),
        F.col("parent").alias("above"),
        *((F.col(f"up_{v}") + F.col(f"chain_{v}")).alias(f"lifted_{v}") for v in values),
    )
    rest = tree.join(chains.select("id"), "id", "left_anti").join(lifted, "id", "left")
    return rest.select(
        "id",
        F.coalesce("above", "parent").alias("parent"),
        *values,
        *(F.coalesce(f"lifted_{v}", f"up_{v}").alias(f"up_{v}") for v in values),
    ).checkpoint(), folded


def rake_leaves(tree: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rake: takes all leaves out of ``tree`` and adds them to their parents; (tree, leaves)."""
    parents = tree.where("parent is not null").select(F.col("parent").alias("id")).distinct()
    leaves = tree.join(parents, "id", "left_anti").checkpoint()
    given = leaves.where("parent is not null").groupBy(F.col("parent").alias("id"))
    given = given.agg(*(F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"given_{v}") for v in values))
    rest = tree.join(parents, "id", "left_semi").join(given, "id", "left")
    added = [(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values]
    return rest.select("id", "parent", *added, *(f"up_{v}" for v in values)).checkpoint(), leaves.select("id", *values)


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """(``id``, the sum of each of ``values`` over the node and all below it) for nodes (``id``, ``parent``, values).

    Parallel tree contraction: chains are folded and leaves are raked by turns until nothing is
    left, in a number of rounds that grows with the logarithm of the tree, however deep it is.
    Then the folded nodes are restored, last fold first, from the sums of the nodes below them.
    """
    tree = tree.select("id", "parent", *values, *(F.lit(0).cast("long").alias(f"up_{v}") for v in values)).checkpoint()
    found, folds = tree.select("id", *values).limit(0), []
    while not tree.isEmpty():
        tree, folded = fold_chains(tree, values)
        folds.append(folded)
        tree, leaves = rake_leaves(tree, values)
        found = found.union(leaves)
    for folded in reversed(folds):
        below = found.select(F.col("id").alias("below"), *(F.col(v).alias(f"below_{v}") for v in values))
        sums = [(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]
        found = found.union(folded.join(below, "below").select("id", *sums)).checkpoint()
    return found


def listed_ids(ends: DataFrame) -> DataFrame:
    """(``id``, ``ends_sha256``): the digest of the ascending, comma-joined ``conv_id`` of each ``id``.

    Ids are hashed one after the other as they come sorted, so a node where a third of all
    conversations end takes no more memory than any other.
    """
    sorted_ends = ends.repartition("id").sortWithinPartitions("id", "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for node, conversation in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if node != now:
                    done.append((now, digest))
                    now, digest = node, hashlib.sha256(str(conversation).encode())
                else:
                    digest.update(f",{conversation}".encode())
            yield written(done)
        yield written([(now, digest)])

    def written(done: list[tuple]) -> pa.RecordBatch:
        done = [(node, digest.hexdigest()) for node, digest in done if digest]
        columns = [pa.array([d[k] for d in done], pa.string()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])

    node = F.concat_ws(" ", "id.first", "id.second").alias("node")
    found = sorted_ends.select(node, "conv_id").mapInArrow(digests, "node string, ends_sha256 string")
    halves = F.split("node", " ")
    back = F.struct(halves[0].cast("long").alias("first"), halves[1].cast("long").alias("second")).alias("id")
    return found.select(back, "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns are sorted
    by ``turn``, null first, ties by role and a hash of the text. Null roles and texts count as
    empty, turns without a ``conv_id`` belong to no conversation, and other columns are ignored.
    ``conversations`` may list ``conv_id`` of further ones that have no turns.

    A node at ``depth`` d stands for conversations whose first d turns agree in role and text; the
    root, at depth 0, for all. ``conv_id`` is its smallest conversation and ``parent_conv_id`` that
    of its parent, ``n_convs`` and ``n_children`` count its conversations and children, ``n_leaves``
    the childless nodes in its subtree. ``saved_tokens`` sums up over its subtree how many words
    are repeated: those of a node's last text times its conversations but one. ``ends_sha256``
    is the digest of the comma-joined ids of conversations that end here. No conversations
    give no rows.

    Agreement is decided by 128 bits: the exclusive or of two hashes of each turn and its place.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("first"),
        F.xxhash64(F.lit(2), role, text).alias("second"),
        n_words(text).alias("words"),
    )
    order = ["turn", "role", "first"]
    placed = with_running(ranged(rows, "conv_id", *order), ["conv_id"], order, {"depth": F.lit(1).cast("long")})
    own = {n: F.xxhash64(n, "depth") for n in ("first", "second")}
    placed = placed.select("_part", "conv_id", "depth", "words", *(h.alias(f"own_{n}") for n, h in own.items()))
    paths = with_running(
        placed, ["conv_id"], ["depth"], {n: F.col(f"own_{n}") for n in own}, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    ).select(
        "conv_id",
        "depth",
        "words",
        F.struct("first", "second").alias("id"),
        F.struct(*(F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(n) for n in own)).alias("parent"),
    ).checkpoint()

    root = F.struct(F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("second"))
    ends = paths.groupBy("conv_id").agg(F.max_by("id", "depth").alias("id"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        ends = ends.union(silent.join(ends, "conv_id", "left_anti").select("conv_id", root.alias("id")))
    ends = ends.checkpoint()

    nodes = paths.groupBy("id").agg(
        F.min("parent").alias("parent"),
        F.min("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("words").alias("words"),
    )
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(root.alias("id"), F.lit(None).cast("struct<first:long,second:long>").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = nodes.union(top).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").fillna(0, ["n_children"]).checkpoint()

    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("words")
    sums = subtree_sums(nodes.select("id", "parent", leaf.alias("n_leaves"), saved.alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    nobody = hashlib.sha256(b"").hexdigest()
    whole = nodes.join(sums, "id").join(listed_ids(ends), "id", "left").fillna(nobody, ["ends_sha256"])
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
