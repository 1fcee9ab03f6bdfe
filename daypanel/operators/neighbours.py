"""Exact nearest neighbours of many rows without comparing every row with every other.

Rows have a position on one axis that never differs by more than their distance. They are cut
into ranges of that axis. A query first meets the rows of its own range; the k-th distance
found there is how far any nearer row can lie on the axis, and only ranges within that reach
are searched after it. Ranges with many rows or many queries are split over several tasks, so
no task grows with the data.

Where very many rows share a position, one axis does not tell them apart. With a second axis the
ranges become strips, each of which is cut into ranges of the other axis.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.session import checkpoint_dir

ROWS_PER_RANGE = 2048
MAX_RANGES = 65_536  # over all groups: their bounds go to every task
FOUND = "group string, row long, distance double, neighbour long, value double"
NOTHING = pd.DataFrame({"group": [""], "row": [0], "distance": [0.0], "neighbour": [0], "value": [0.0]}).iloc[:0]
SLACK = 1e-9  # for rounding in positions and distances
PLANE_SLACK = 1e-15  # there positions are coordinates, and rows may differ in their last digits alone
ALMOST_EQUAL = 1e-7
COMPARED_AT_ONCE = 64  # queries, so that their distances to a range stay in the processor's cache

Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]


def numbered(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with a unique ``row`` number in the order of ``keys``; stored, so that the numbers stay."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()  # sorting reads its input twice
    return rows.orderBy(*keys).withColumn("row", F.monotonically_increasing_id()).checkpoint()


def range_cuts(points: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> dict[str, np.ndarray]:
    """Ascending positions between ranges of about equal size, for each ``group`` of ``points`` (a short list)."""
    sizes = points.groupBy("group").count().agg(F.max("count"), F.count("*")).first()
    n = min(-(-(sizes[0] or 0) // rows_per_range), MAX_RANGES // max(sizes[1], 1))
    if n <= 1:
        return {}
    shares = [k / n for k in range(1, n)]
    cuts = points.groupBy("group").agg(F.percentile_approx("position", shares, max(10_000, 4 * n)).alias("cuts"), F.count("*").alias("n"))
    # Smaller groups have fewer ranges, not smaller ones.
    return {r["group"]: np.unique(r["cuts"][:: max(1, n * rows_per_range // r["n"])]) for r in cuts.collect() if r["cuts"]}


def range_at(cuts: dict[str, np.ndarray], position: Column, group: str = "group") -> Column:
    """The number of the range that holds ``position`` in the row's ``group``."""

    def number(groups: pd.Series, positions: pd.Series) -> pd.Series:
        found = pd.Series(0, index=groups.index, dtype="int32")
        for name, held in positions.groupby(groups):
            if name in cuts:
                found[held.index] = np.searchsorted(cuts[name], held.to_numpy(), side="right")
        return found

    return F.pandas_udf(number, "int")(F.col(group), position) if cuts else F.lit(0)


def in_strip(rows: DataFrame) -> DataFrame:
    """``rows`` with ``strip``, the name of strip ``number`` of their group."""
    return rows.withColumn("strip", F.concat_ws("/", F.col("number").cast("string"), "group"))


def strip_cuts(points: DataFrame, rows_per_range: int) -> dict[str, np.ndarray]:
    """Cuts of ``position`` into strips, about as many as each strip will have ranges.

    No cut goes through rows whose positions are almost equal: the other axis tells these apart.
    """
    largest = points.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    strips = {}
    for group, cuts in range_cuts(points, max(rows_per_range, math.isqrt(largest * rows_per_range))).items():
        close = ALMOST_EQUAL * max(1.0, np.abs(cuts).max())
        strips[group] = cuts[np.diff(cuts, prepend=-np.inf) > close] - close
    return strips


def side_by_side(points: DataFrame, queries: DataFrame, rows_per_range: int) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt to tasks (``group``, ``range``, ``points_part``, ``queries_part``) of bounded size.

    Points of ranges that no query visits are left out.
    """
    parts = F.ceil(F.col("count") / rows_per_range).cast("int")
    sides = [t.groupBy("group", "range").count().select("group", "range", parts.alias(n))
             for t, n in ((points, "n_points"), (queries, "n_queries"))]
    visited = F.broadcast(sides[0].join(sides[1], ["group", "range"]))  # one row for each range at most

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        held = rows.join(visited, ["group", "range"])
        held = held.withColumn(f"{own}_part", F.pmod(F.xxhash64("row"), F.col(f"n_{own}")).cast("int"))
        every = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1))
        return held.withColumn(f"{other}_part", every).drop("n_points", "n_queries")

    return dealt(points, "points", "queries"), dealt(queries, "queries", "points")


def smallest(far: np.ndarray, k: int) -> np.ndarray:
    """True for the ``k`` smallest finite values of each row; of equal ones, those further left."""
    if far.shape[1] <= k:
        return np.isfinite(far)
    last = np.partition(far, k - 1, axis=1)[:, k - 1, None]
    below, equal = far < last, far == last
    if below.sum() + equal.sum() > k * len(far):
        equal &= np.cumsum(equal, axis=1) <= k - below.sum(axis=1, keepdims=True)
    return (below | equal) & np.isfinite(far)


def nearest_in_blocks(points: DataFrame, queries: DataFrame, blocks: Sequence[str], columns: Sequence[str],
                      distance: Distance, k: int) -> DataFrame:
    """The k nearest points of each query among those equal in ``blocks``, each of which is one task."""
    columns = list(columns)

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return NOTHING
        held = held.sort_values("row")  # of equal distances, the smaller row number first
        rows, others, values = (t[c].to_numpy() for t, c in ((asked, "row"), (held, "row"), (held, "value")))
        own, theirs = asked[columns].to_numpy(float), held[columns].to_numpy(float)
        parts = []
        for start in range(0, len(asked), COMPARED_AT_ONCE):
            now = slice(start, start + COMPARED_AT_ONCE)
            far = distance(own[now], theirs)
            far[rows[now, None] == others[None, :]] = np.inf
            at, near = np.nonzero(smallest(far, k))
            parts.append((start + at, far[at, near], near))
        at, found, near = map(np.concatenate, zip(*parts))
        return pd.DataFrame({
            "group": asked["group"].to_numpy()[at], "row": rows[at], "distance": found,
            "neighbour": others[near], "value": values.astype(float)[near],
        })

    needed = dict.fromkeys([*blocks, "group", "row", *columns])
    queries = queries.select(*(F.col(c).alias(c) for c in needed))  # points may come from the same table
    points = points.select(*needed, "value")
    return queries.groupBy(*blocks).cogroup(points.groupBy(*blocks)).applyInPandas(nearest, FOUND)


def _compared(points: DataFrame, queries: DataFrame, columns: Sequence[str], distance: Distance, k: int,
              rows_per_range: int) -> DataFrame:
    held, asked = side_by_side(points, queries, rows_per_range)
    return nearest_in_blocks(held, asked, ["group", "range", "points_part", "queries_part"], columns, distance, k)


def _nearest_k(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("group", "row").orderBy("distance", "neighbour")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).drop("rank")


def with_reach(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``queries`` with ``wide``: how far from their position a point nearer than the k-th one ``found`` can lie."""
    reach = found.groupBy("group", "row").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    return queries.join(reach, ["group", "row"], "left").withColumn("wide", F.coalesce("reach", F.lit(float("inf")))).drop("reach")


def ranges_around(rows: DataFrame, cuts: dict[str, np.ndarray], position: str, name: str, group: str = "group",
                  slack: float = SLACK) -> DataFrame:
    """``rows`` once for each range, called ``name``, that lies within ``wide`` of their position."""
    wide = F.col("wide") + slack * (1 + F.col("wide") + F.abs(position))
    near = rows.withColumns({"first": range_at(cuts, F.col(position) - wide, group), "last": range_at(cuts, F.col(position) + wide, group)})
    return near.withColumn(name, F.explode(F.sequence("first", "last"))).drop("first", "last")


def ranges_in_reach(queries: DataFrame, found: DataFrame, cuts: dict[str, np.ndarray], k: int) -> DataFrame:
    """``queries`` once for each further range that can hold a point nearer than the k-th one ``found``."""
    further = ranges_around(with_reach(queries, found, k), cuts, "position", "other").where("other <> range")
    return further.withColumn("range", F.col("other")).drop("other", "wide")


def nearest_neighbours(points: DataFrame, queries: DataFrame, columns: Sequence[str], distance: Distance, k: int,
                       rows_per_range: int = ROWS_PER_RANGE, across: str | None = None) -> DataFrame:
    """The ``k`` nearest points of each query in its ``group``: (group, row, distance, neighbour, value).

    Both tables have ``group``, a unique ``row``, a ``position`` and ``columns``; points also a
    ``value``. ``distance`` takes two matrices of the columns and returns all distances between
    their rows, infinite where a point is no neighbour; it must never be less than the difference
    of positions. A row is no neighbour of itself. Equal distances go by the points' row numbers.
    Queries with fewer than ``k`` possible neighbours have fewer rows. ``across`` may name one of the
    ``columns`` as a second position, for which the same holds.
    """
    if across:
        return _nearest_in_plane(points, queries, columns, distance, k, rows_per_range, across)
    cuts = range_cuts(points, rows_per_range)
    points = points.withColumn("range", range_at(cuts, F.col("position")))
    queries = queries.withColumn("range", range_at(cuts, F.col("position")))
    found = _nearest_k(_compared(points, queries, columns, distance, k, rows_per_range), k)
    if not cuts:
        return found
    found = found.checkpoint()
    further = ranges_in_reach(queries, found, cuts, k).checkpoint()
    return _nearest_k(found.union(_compared(points, further, columns, distance, k, rows_per_range)), k)


def _nearest_in_plane(points: DataFrame, queries: DataFrame, columns: Sequence[str], distance: Distance, k: int,
                      rows_per_range: int, across: str) -> DataFrame:
    strips = strip_cuts(points, rows_per_range)
    points, queries = (in_strip(t.withColumn("number", range_at(strips, F.col("position")))) for t in (points, queries))
    cuts = range_cuts(points.select(F.col("strip").alias("group"), F.col(across).alias("position")), rows_per_range)
    points, queries = (t.withColumn("range", range_at(cuts, F.col(across), "strip")).checkpoint() for t in (points, queries))

    def compared(asked: DataFrame) -> DataFrame:
        cell = F.col("number").cast("long") * MAX_RANGES + F.col("range")
        return _compared(points.withColumn("range", cell), asked.withColumn("range", cell), columns, distance, k, rows_per_range)

    found = _nearest_k(compared(queries), k)
    if not cuts:
        return found
    found = found.checkpoint()
    own = with_reach(queries.withColumnsRenamed({"number": "own_number", "range": "own_range"}), found, k)
    near = in_strip(ranges_around(own, strips, "position", "number", slack=PLANE_SLACK))
    near = ranges_around(near, cuts, across, "range", "strip", PLANE_SLACK)
    further = near.where("number <> own_number or range <> own_range").drop("own_number", "own_range", "wide").checkpoint()
    return _nearest_k(found.union(compared(further)), k)
