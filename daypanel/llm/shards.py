"""Balanced shards: groups of equal texts stay together and go, largest first, to the least loaded shard."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.session import checkpoint_dir

BUNDLES = 65_536
ROWS_PER_CELL = 200_000


def longest_first(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(item, shard) of each (item, size): longest-processing-time scheduling through a heap."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        placed.append((item, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes plus one; a null text has no bytes and counts
    as the empty one. Equal texts share a shard. Slots number a shard's rows from 0 without
    gaps. Repeated and null keys keep a row each. Other columns of ``docs`` are not returned.

    The heap runs on the driver over a bounded list: a group with at least a 65,536th of all
    bytes is an item of its own (so there are at most 65,536 such groups), and all smaller
    groups are bundled by hash into 65,536 items.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias(key),
        (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("_group"),
    ).checkpoint()  # without the texts, and read four times below
    bundle = F.pmod(F.col("_group"), F.lit(BUNDLES))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * BUNDLES >= F.lit(total)
    # A hash below BUNDLES in absolute value could be mistaken for a bundle: such groups are bundled.
    alone = large & (F.abs(F.col("_group")) >= BUNDLES)
    items = groups.groupBy(F.when(alone, F.col("_group")).otherwise(bundle).alias("_item")).agg(F.sum("size"))
    placed = longest_first([tuple(r) for r in items.collect()], shards)
    where = F.broadcast(spark.createDataFrame(placed, "_item long, shard int"))

    own = where.select(F.col("_item").alias("_group"), F.col("shard").alias("_own"))
    shared = where.select(F.col("_item").alias("_bundle"), F.col("shard").alias("_shared"))
    dealt = (
        rows.join(own, "_group", "left")
        .withColumn("_bundle", bundle)
        .join(shared, "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
    )
    return with_slots(dealt, key, rows.count()).select(key, "size", "text_crc32", "shard", "slot")


def with_slots(dealt: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Numbers the rows of each shard from 0, cell by cell, so that no task sorts a whole shard."""
    cells = n_rows // ROWS_PER_CELL + 1
    dealt = dealt.withColumn("_cell", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(cells)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy("shard", "_cell")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(key, "text_crc32"))
    return dealt.withColumn("_place", place).join(first, ["shard", "_cell"]).withColumn(
        "slot", (F.col("_first") + F.col("_place") - 1).cast("long")
    )
