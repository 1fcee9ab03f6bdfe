"""Keeps rows that a later join will not need out of its shuffle, with a bitmap of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 24  # two megabytes of bits at most
MAYBE = "_maybe"


def marked(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with the boolean ``_maybe``: false only if ``key`` is not among the keys in ``keys``' column of that name.

    Keys are hashed to the cells of a bitmap that is broadcast. With more keys than cells it
    marks every row, and the join after it does all the work.
    """
    cell = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(CELLS)) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(cell).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("_bits")
    )
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    held = rows.withColumn("_bucket", F.bitmap_bucket_number(cell)).join(F.broadcast(bits), "_bucket", "left")
    return held.withColumn(MAYBE, F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bits")
