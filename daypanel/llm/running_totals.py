"""Running totals within groups of any size: rows are sorted by range over many partitions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.session import checkpoint_dir

PART = "_part"


def ranged(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` dealt to partitions by ranges of ``order``, whose number is in ``_part``; stored, so that it stays."""
    checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()).checkpoint()


def with_running(
    placed: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    total: Callable[[Column], Column] = F.sum,
    add: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """The rows of ``ranged(..., *groups, *order)`` with the total of each value up to and including each row.

    Every partition sums up its part of a group; totals of earlier parts are added to the running
    totals inside a part. Groups must not be null.
    """
    earlier = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = placed.groupBy(PART, *groups).agg(*(total(v).alias(n) for n, v in values.items()))
    before = parts.select(PART, *groups, *(F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in values))
    joined = placed.join(before, [PART, *groups])
    return joined.select(*placed.columns, *(add(total(v).over(inside), F.col(f"_{n}")).alias(n) for n, v in values.items()))
