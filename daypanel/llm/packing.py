"""Best-fit packing of documents into training sequences without mixing related documents."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
PIECES_PER_BLOCK = 6000
PACKED = (
    "bin_id long, n_chars long, pieces array<struct<doc_id:long,start:long,length:long,offset:long>>, text string"
)
PIECES_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "offset")]))


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each piece, largest first, in the tightest bin without its source or cluster.

    Open bins are ordered by the room left; from the first with enough room the search goes on
    to the next roomier one while source or cluster bitmaps clash. Null sources and clusters
    never clash.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    repeated = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}  # one seen once clashes with nothing
    bins: list[int] = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    held: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = source_bit.get(sources[i], 0), cluster_bit.get(clusters[i], 0)
        for at in range(bisect_left(room, (sizes[i], -1)), len(room)):
            left, b = room[at]
            if not (held[b][0] & source or held[b][1] & cluster):
                del room[at]
                break
        else:
            left, b = capacity, len(held)
            held.append([0, 0])
        held[b][0] |= source
        held[b][1] |= cluster
        bins[i] = b
        if left > sizes[i]:
            insort(room, (left - sizes[i], b))
    return bins


def pack(
    docs: DataFrame, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id", source: str = "source",
    cluster: str | None = None,
) -> DataFrame:
    """Packs whole texts into sequences of at most ``capacity`` characters; one row per sequence.

    ``pieces`` lists, by offset in the sequence, which part of which document it holds. A text
    longer than the capacity is cut into full sequences and a rest; every other text stays in
    one piece. No sequence holds two pieces of one source or of one duplicate cluster (column
    ``cluster``; without it, equal texts are a cluster). Null sources and clusters clash with nothing. A null
    or empty text becomes a piece without characters, so every document appears. Other columns
    are not returned; no documents give no rows.

    Documents are dealt by hash into blocks of a few thousand pieces, and each block packs its
    own sequences in one task: a source with a third of all rows spreads over all blocks.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    n_pieces = F.greatest(F.ceil(F.char_length(content) / F.lit(capacity)), F.lit(1))
    total = docs.agg(F.sum(n_pieces)).first()[0] or 0
    cut = F.regexp_extract_all(content, F.lit(f"(?s).{{1,{capacity}}}"), F.lit(0))
    pieces = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        (F.xxhash64(content) if cluster is None else F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster))).alias("cluster"),
        F.posexplode_outer(cut).alias("piece", "text"),
    ).withColumns(
        {
            "piece": F.coalesce("piece", F.lit(0)),
            "start": F.coalesce(F.col("piece") * F.lit(capacity), F.lit(0)).cast("long"),
            "text": F.coalesce("text", F.lit("")),
        }
    )
    blocks = total // PIECES_PER_BLOCK + 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(blocks)))

    def sequences(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("cluster", "ascending")])
        texts = block["text"].to_pylist()
        sizes = [len(t) for t in texts]
        bins = best_fit(sizes, block["source"].to_pylist(), block["cluster"].to_pylist(), capacity)
        ids, starts, number = block["doc_id"].to_pylist(), block["start"].to_pylist(), block["block"][0].as_py()
        held: list[list[dict]] = [[] for _ in range(max(bins) + 1)]
        joined: list[list[str]] = [[] for _ in held]
        filled = [0] * len(held)
        for i, b in enumerate(bins):
            held[b].append({"doc_id": ids[i], "start": starts[i], "length": sizes[i], "offset": filled[b]})
            joined[b].append(texts[i])
            filled[b] += sizes[i]
        return pa.table(
            {
                "bin_id": pa.array([number << 32 | b for b in range(len(held))], pa.int64()),
                "n_chars": pa.array(filled, pa.int64()),
                "pieces": pa.array(held, PIECES_TYPE),
                "text": pa.array(["".join(t) for t in joined], pa.string()),
            }
        )

    return dealt.groupBy("block").applyInArrow(sequences, PACKED)
