"""Near duplicates by word shingles: a grouped prefix join with exact verification.

Documents with equal shingle sets form one group, and only groups are compared. Two sets that
are similar enough share a shingle among their first ones, in any fixed order of all shingles;
taking frequent shingles last keeps those prefixes selective.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.components import connected_components
from daypanel.operators.key_filter import MAYBE, marked
from daypanel.llm.shingles import WordHasher, mixed, shingle_sets
from daypanel.llm.task_sums import summed_over_tasks
from daypanel.llm.text import sliced, utf8
from daypanel.session import checkpoint_dir

SIMILAR_PERCENT = 80
CELLS = 1 << 22
PAIRS_AT_ONCE = 500  # whose texts are copied out of an Arrow batch together
#: Prefix shingles that two similar sets share at least, by their sizes a and b.
SHARED = "least(1 - (4 * {0} + 4) div 5, 1 - (4 * {1} + 4) div 5) + (4 * ({0} + {1}) + 8) div 9"
SET_SCHEMA = "id long, n_shingles long, rare long, signature long, parity array<long>, prefix array<long>"
SET_FIELDS = ["id", "n_shingles", "rare", "signature", "parity", "prefix"]
#: Sets differing in d shingles differ in at most d parity bits; similar ones in a ninth of both sizes.
CLOSE = "9 * (" + " + ".join(f"bit_count(l.parity[{k}] ^ r.parity[{k}])" for k in range(16)) + ") <= l.n + r.n"
#: Similar sets have similar sizes.
IN_REACH = "100 * least({0}, {1}) >= 80 * greatest({0}, {1})"


def frequent_cells(texts: DataFrame) -> np.ndarray:
    """For each hash cell, whether its shingles are frequent in the corpus, as packed bits.

    This only orders the prefixes, results do not depend on it. Every task counts its own
    documents' shingles in a table of fixed size, and the tables are summed.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen, hasher = np.zeros(CELLS, np.uint32), WordHasher()
        for batch in (part for whole in batches for part in sliced(whole, 2000)):
            for shingles in shingle_sets(utf8(batch.column(0)), hasher):
                seen[(shingles & np.uint64(CELLS - 1)).astype(np.int64)] += 1
        return seen

    seen = summed_over_tasks(texts.select("text"), counts, CELLS, np.uint32)
    usual = seen.mean()
    return np.packbits(seen > usual + 5 * np.sqrt(usual) + 6)


def prefixes(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """One row per text, describing its shingle set.

    ``n_shingles`` is the set's size, ``rare`` the number of infrequent shingles, ``signature`` a
    hash of the whole set, ``parity`` 1,024 bits, each flipped once by every shingle that falls
    on it, and ``prefix`` the first shingles in the common order.
    """
    late = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, hasher = np.unpackbits(late.value).astype(bool), WordHasher()
        for batch in (part for whole in batches for part in sliced(whole, 2000)):
            sizes, rare, signatures, parities, first = [], [], [], [], []
            for shingles in shingle_sets(utf8(batch.column(1)), hasher):
                n = len(shingles)
                last = hot[(shingles & np.uint64(CELLS - 1)).astype(np.int64)]
                kept = n - -(-SIMILAR_PERCENT * n // 100) + 1 if n else 0
                first.append(np.concatenate([shingles[~last], shingles[last]])[:kept].view(np.int64))
                sizes.append(n)
                places = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024)
                parities.append(np.packbits(places & 1).view(np.int64))
                rare.append(n - int(last.sum()))
                signatures.append(mixed(shingles).sum(dtype=np.uint64).view(np.int64))
            ends = np.cumsum([0] + [len(f) for f in first]).astype(np.int32)
            arrays = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(rare, pa.int64()),
                pa.array(signatures, pa.int64()),
                pa.array(parities, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *first])),
            ]
            yield pa.RecordBatch.from_arrays(arrays, SET_FIELDS)

    return texts.mapInArrow(rows, SET_SCHEMA)


def shared_prefixes(groups: DataFrame) -> DataFrame:
    """(token, pivot, pivot_n, id, n) of every prefix shingle that several groups have.

    The pivot is the group with the fewest infrequent shingles, hence the least edited copy.
   """
    tokens = groups.select(F.explode("prefix").alias("token"), "id", F.col("n_shingles").alias("n"), "rare")
    tokens = tokens.repartition("token").sortWithinPartitions("token", "rare", "id")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None  # the last row, whose run may go on
        pivot: tuple | None = None
        for batch in batches:
            token, ids, n = (batch.column(k).to_numpy() for k in range(3))
            if held is not None:
                token, ids, n = (np.concatenate([[h], c]) for h, c in zip(held, (token, ids, n)))
            new = np.flatnonzero(np.diff(token, prepend=token[:1] ^ 1))
            first = np.repeat(new, np.diff(new, append=len(token)))
            pivots, pivot_n = ids[first], n[first]
            if pivot is not None and pivot[0] == token[0]:
                own = first == 0
                pivots[own], pivot_n[own] = pivot[1], pivot[2]
            member = np.ones(len(token), bool)
            member[new] = False
            if held is not None:
                member[0] = False  # given out already, or the run's pivot
            pivot, held = (token[-1], pivots[-1], pivot_n[-1]), (token[-1], ids[-1], n[-1])
            columns = [token, pivots, pivot_n, ids, n]
            yield pa.RecordBatch.from_arrays([pa.array(c[member]) for c in columns], ["token", "pivot", "pivot_n", "id", "n"])

    return tokens.mapInArrow(runs, "token long, pivot long, pivot_n long, id long, n long")


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, judged on their whole texts."""
    hasher = WordHasher()

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[bytes, np.ndarray] = {}
        verdicts = []
        for k in range(0, len(left), PAIRS_AT_ONCE):
            for a, b in zip(utf8(left.slice(k, PAIRS_AT_ONCE)), utf8(right.slice(k, PAIRS_AT_ONCE))):
                if a not in known:
                    known.clear()  # pairs of one text stand together
                    known[a] = next(shingle_sets([a], hasher))
                x, y = known[a], next(shingle_sets([b], hasher))
                both = len(np.intersect1d(x, y, assume_unique=True))
                verdicts.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
        return pa.array(verdicts, pa.bool_())

    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    texts = marked(texts, "id", ends).where(MAYBE)
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a").where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b")


def near_duplicate_components(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) of every row of ``docs``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    0.8 or more; a component is named by its smallest key. Words are runs of anything but ASCII
    white space, ASCII letters in lower case; fewer than five words are one shingle. A null,
    empty or blank text has no shingles and stays alone. A null key stays null and alone.
    Repeated keys are taken as one document with several versions. Shingles are compared by
    64-bit hashes.

    Links within a group of near copies are first looked for between each member and the
    smallest one that shares a shingle of its prefix. Only pairs that this leaves in different
    components are then compared with each other, so no link is missed and a group of copies
    never forms all its pairs.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = prefixes(texts, frequent_cells(texts)).checkpoint()
    known = sets.where("n_shingles > 0 and id is not null")
    leads = known.groupBy("signature", "n_shingles").agg(F.min("id").alias("lead"))
    groups = known.join(leads, ["signature", "n_shingles"])
    leads_only = groups.where("id = lead").dropDuplicates(["id"])
    shared = shared_prefixes(leads_only).checkpoint()
    near = shared.groupBy("pivot", "id", "pivot_n", "n").count()
    # Some of a pair's shingles may have another pivot; pairs missed here are compared below.
    near = near.where(f"{IN_REACH.format('pivot_n', 'n')} and 4 * count >= {SHARED.format('pivot_n', 'n')}").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    outline = leads_only.select("id", "parity", F.col("n_shingles").alias("n"))
    close = near.alias("p").join(outline.alias("l"), F.expr("p.a = l.id")).join(outline.alias("r"), F.expr(f"p.b = r.id and {CLOSE}"))
    close = close.select("a", "b").checkpoint()
    links = linked(close, texts).checkpoint()
    found = connected_components(links).checkpoint()

    members = shared.select("token", "id", "n").union(
        shared.select("token", F.col("pivot").alias("id"), F.col("pivot_n").alias("n")).distinct()
    )
    placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_tokens = placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    apart = placed.join(mixed_tokens.select("token"), "token", "left_semi")
    apart = apart.join(leads_only.select("id", "parity"), "id").checkpoint()
    other = apart.alias("l").join(apart.alias("r"), F.expr(f"l.token = r.token and l.id < r.id and l.component <> r.component and {IN_REACH.format('l.n', 'r.n')} and {CLOSE}"))
    counted = other.groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b"), F.col("l.n").alias("n"), F.col("r.n").alias("m")).count()
    enough = counted.where(f"count >= {SHARED.format('n', 'm')}").select("a", "b")
    other = enough.join(close, ["a", "b"], "left_anti")
    links = links.union(linked(other.checkpoint(), texts)).checkpoint()

    equal = groups.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b"))
    found = connected_components(links.union(equal)).withColumnRenamed("id", key)
    return (
        sets.select(F.col("id").alias(key), "n_shingles")
        .join(found, key, "left")
        .select(key, "n_shingles", F.coalesce("component", key).alias("component_id"))
    )
