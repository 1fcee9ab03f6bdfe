"""Exact removal of repeated passages: suffix arrays over the parts of the corpus that may repeat.

Every string of 100 bytes belongs to one piece of its document: the run of such strings that
have the same smallest hash of 20 bytes. Equal strings therefore lie in pieces with an equal hash.
Pieces that are equal as a whole are settled by their hashes alone; only different pieces with
the same smallest hash have their strings compared, in suffix arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.operators.key_filter import MAYBE, marked
from daypanel.llm.shingles import BASE, LETTERS, mixed, powers
from daypanel.llm.suffix_arrays import common_prefixes, suffix_array
from daypanel.llm.text import ARROW_TYPES, utf8
from daypanel.session import checkpoint_dir

REPEAT = 100
GRAM = 20
CHUNK_BYTES = 400_000
SHARD_BYTES = 1_000_000
PIECES = "low long, whole long, doc long, start int, n int, loops boolean"
GRAMS = REPEAT - GRAM + 1  # in a string
FOUND = "covered boolean, low long, doc long, start int, n int"
RUNS = "doc long, start int, n int"
SHARD_RESULT = f"{RUNS}, low long, range int, docs array<long>, starts array<int>, strings binary"
RANGES = 64  # that a split hash's strings are merged in, for each shard's worth of them


def pieces_of(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """(low, whole, doc, start, n, loops) of every piece of ``n`` strings.

    ``low`` is their smallest hash, ``whole`` the hash of all their bytes, and ``loops`` tells
    that the smallest hash occurs more than once, so that strings may repeat inside the piece.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    if len(data) < REPEAT:
        return [np.zeros(0, np.int64)] * 5 + [np.zeros(0, bool)]
    up, down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * up)])
    low = grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    width = 1
    while width * 2 <= GRAMS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = GRAMS - width
    low = np.minimum(low[: len(low) - rest], low[rest:])
    begins = np.cumsum(lengths) - lengths
    of = np.repeat(np.arange(len(texts)), lengths)[: len(low)]
    whole = np.arange(len(low)) + REPEAT <= (begins + lengths)[of]
    new = whole & np.concatenate([[True], (low[1:] != low[:-1]) | (of[1:] != of[:-1])])
    first = np.flatnonzero(new)
    counts = np.add.reduceat(whole, first, dtype=np.int64) if len(first) else first
    last = first + counts + REPEAT - 1
    content = mixed((sums[last] - sums[first]) * down[first] + counts.astype(np.uint64))
    near = np.arange(2 * GRAMS - 1)
    at = np.minimum(first[:, None] + near, len(grams) - 1)
    lowest = (grams[at] == low[first][:, None]) & (near < counts[:, None] + GRAMS - 1)
    loops = (counts > GRAMS) | (lowest.sum(axis=1) > 1)
    return [low[first].view(np.int64), content.view(np.int64), docs[of[first]], first - begins[of[first]], counts, loops]


def pieces(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, a, held = utf8(batch.column(1)), batch.column(0).to_numpy(), 0, 0
            for b, text in enumerate(texts, 1):
                held += len(text)
                if held >= CHUNK_BYTES or b == len(texts):
                    yield batch_of(PIECES, pieces_of(texts[a:b], ids[a:b]))
                    a, held = b, 0

    return docs.mapInArrow(rows, PIECES)


def batch_of(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    kinds |= {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def settled_and_open(found: DataFrame) -> DataFrame:
    """Later copies of equal pieces (``covered``), and first ones whose strings may repeat in other pieces or inside.

    Rows come sorted, so a run of equal hashes is judged as it streams by; between batches only
    the run's first piece and the last row are remembered.
    """
    dealt = found.repartition("low").sortWithinPartitions("low", "whole", "doc", "start")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = place = None  # the last row's piece, and where it stands: a repeated row is no repeat
        lead: list | None = None  # the first piece of the last hash, while no other piece shares it
        for batch in batches:
            if not batch.num_rows:
                continue
            low, whole, doc, start, n, loops = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(6))
            same_low = np.concatenate([[before is not None and before[0] == low[0]], low[1:] == low[:-1]])
            same_piece = same_low & np.concatenate([[before is not None and before[1] == whole[0]], whole[1:] == whole[:-1]])
            further = same_low & ~same_piece  # another piece with a hash already seen
            opens = further.copy()
            runs = np.flatnonzero(~same_low)
            if len(runs):
                shared = np.logical_or.reduceat(further, runs)
                opens[runs[shared]] = True
            opens |= loops & ~same_piece
            own = slice(0, runs[0] if len(runs) else len(low))
            if lead is not None and further[own].any():
                yield batch_of(FOUND, [[False], *([x] for x in lead)])
                lead = None
            if len(runs):
                k = runs[-1]
                lead = None if opens[k] else [low[k], doc[k], start[k], n[k]]
            before = [low[-1], whole[-1]]
            told = same_piece | opens
            told &= ~(same_piece & np.concatenate([[place == (doc[0], start[0])], (doc[1:] == doc[:-1]) & (start[1:] == start[:-1])]))
            place = (doc[-1], start[-1])
            yield batch_of(FOUND, [same_piece[told], low[told], doc[told], start[told], n[told]])

    return dealt.mapInArrow(rows, FOUND)


def repeats_in_shard(shard: pa.Table) -> pa.Table:
    """Strings of the shard's pieces that begin earlier in another place, as runs (doc, start, n).

    Where a hash has pieces in several shards, the strings first seen here come back too,
    sorted and packed.
    """
    parts = shard["content"].to_pylist()
    data, sizes = b"".join(parts), np.array([len(p) for p in parts])
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < REPEAT)
    of = np.repeat(np.arange(len(parts)), sizes)[order]
    offset = order - (np.cumsum(sizes) - sizes)[of]
    full = offset + REPEAT <= sizes[of]
    order, group, of, offset = order[full], group[full], of[full], offset[full]
    doc, start = shard["doc"].to_numpy()[of], shard["start"].to_numpy()[of] + offset
    by = np.lexsort((start, doc, group))
    order, group, of, doc, start = order[by], group[by], of[by], doc[by], start[by]
    first = np.diff(group, prepend=-1) != 0
    lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    later = (doc != doc[lead]) | (start != start[lead])
    covered_doc, covered_start, n = joined_runs(doc[later], start[later])
    runs = batch_of(SHARD_RESULT, [covered_doc, covered_start, n, *[[None] * len(n)] * 5])
    split = shard["spread"].to_numpy(zero_copy_only=False)[of]
    once = np.flatnonzero(first & (split > 0))
    strings = np.array([data[k : k + REPEAT] for k in order[once]], f"S{REPEAT}")
    low = shard["low"].to_numpy()[of[once]]
    range_ = np.array([zlib.crc32(s) for s in strings.tolist()], np.int64) % np.maximum(split[once] * RANGES, 1).astype(np.int64)
    by = np.lexsort((np.arange(len(once)), range_, low))  # the strings of a range stay sorted
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(low[by]) != 0) | (np.diff(range_[by]) != 0)])[: len(by)])
    lists = [np.split(x[by], cuts[1:]) if len(by) else [] for x in (doc[once], start[once], strings)]
    gone = [None] * len(cuts)
    packed = [low[by][cuts], range_[by][cuts], *lists[:2], [s.tobytes() for s in lists[2]]]
    return pa.Table.from_batches([runs, batch_of(SHARD_RESULT, [gone, gone, gone, *packed])])


def merged(parts: pa.Table) -> pa.Table:
    """Strings that several shards have found: all but the earliest place of each, as runs."""
    strings = [np.frombuffer(s.as_buffer(), f"S{REPEAT}") for s in parts["strings"]]
    known = strings[0]
    for more in strings[1:]:
        at = np.searchsorted(known, more)
        new = known[np.minimum(at, len(known) - 1)] != more
        known = np.insert(known, at[new], more[new])
    group = np.concatenate([np.searchsorted(known, s) for s in strings])
    doc, start = (np.concatenate([x.values.to_numpy() for x in parts[c]]) for c in ("docs", "starts"))
    by = np.lexsort((start, doc, group))
    later = by[np.diff(group[by], prepend=-1) == 0]
    return pa.Table.from_batches([batch_of(RUNS, [*joined_runs(doc[later], start[later])])])


def joined_runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single strings gathered to runs of neighbouring starts."""
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])[: len(doc)])
    ends = np.append(new[1:], len(doc))
    return doc[new], start[new], start[ends - 1] - start[new] + 1 if len(new) else new


def without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Per text, the maximal spans that runs of repeated strings cover, and the bytes outside them."""
    removed, kept = [], []
    for text, found in zip(utf8(texts), runs.to_pylist()):
        spans: list[list[int]] = []
        for run in sorted((r["start"], r["start"] + r["n"] + REPEAT - 1) for r in found or ()):
            if spans and run[0] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], run[1])
            else:
                spans.append(list(run))
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text)
        removed.append([{"start": a, "end": b} for a, b in spans])
    kinds = [ARROW_TYPES["array<struct<start:int,end:int>>"], pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip((removed, kept), kinds)], ["removed", "kept"])


def find_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text without the bytes that a string of 100 bytes covers which also begins earlier.

    Earlier is in a document with a smaller key, or further to the front of the same one.
    Returns ``key``, ``text``, ``removed`` (the maximal runs as start and end in UTF-8 bytes) and
    ``kept`` (the remaining bytes); strings are judged on the texts as they are, not on what is
    left of them. A null text is empty. Rows with a null key
    are left whole and are not compared; rows with the same key count as one document.

    Suffix arrays are built per shard of about a megabyte. All pieces with one smallest hash go
    to one shard, unless they alone are more than it holds: then they are dealt over several,
    and their sorted strings are merged by binary search, range by range.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = texts.where("doc is not null")
    found = settled_and_open(pieces(known)).checkpoint()
    opened = found.where("not covered").groupBy("doc").agg(F.collect_list(F.struct("low", "start", "n")).alias("parts"))
    parts = marked(known, "doc", opened.select("doc")).where(MAYBE).join(opened, "doc").select("doc", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("p"))
    cut = parts.select("doc", "p.*", F.expr(f"substring(text, p.start + 1, p.n + {REPEAT - 1})").alias("content")).checkpoint()
    volume = cut.groupBy("low").agg(F.sum(F.length("content")).alias("bytes"))
    shards = (volume.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES + 1
    large = volume.where(F.col("bytes") > SHARD_BYTES).select("low", F.ceil(F.col("bytes") / SHARD_BYTES).alias("spread"))
    dealt = cut.join(large, "low", "left").withColumns(
        {
            "spread": F.coalesce("spread", F.lit(0)).cast("int"),
            "shard": F.pmod(F.xxhash64("low", F.when(F.col("spread") > 0, F.pmod(F.xxhash64("doc", "start"), "spread"))), F.lit(shards)),
        }
    )
    dealt = dealt.select("shard", "low", "doc", "start", "spread", "content")
    judged = dealt.groupBy("shard").applyInArrow(repeats_in_shard, SHARD_RESULT).checkpoint()
    later = judged.where("low is not null").groupBy("low", "range").applyInArrow(merged, RUNS)

    covered = found.where("covered").select("doc", "start", "n")
    covered = covered.union(judged.where("low is null").select("doc", "start", "n")).union(later).checkpoint()
    runs = covered.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    cut_out = F.arrow_udf(without_runs, "removed array<struct<start:int,end:int>>, kept binary")
    held = marked(texts, "doc", covered.select("doc"))
    none = F.lit(None).cast("array<struct<start:int,n:int>>").alias("runs")
    rows = held.where(MAYBE).join(runs, "doc", "left").select("doc", "text", "runs")
    rows = rows.union(held.where(~F.col(MAYBE)).select("doc", "text", none))
    kept = rows.select("doc", "text", cut_out("text", "runs").alias("cut"))
    return kept.select(F.col("doc").alias(key), "text", "cut.removed", "cut.kept")
