"""Mutual information between features and a continuous target (Kraskov, Stögbauer, Grassberger 2004).

For each feature, the points (x, y) are scaled to unit variance and jittered by a tiny,
key-derived noise so ties break the same way on every run. Each point's distance to its
k-th nearest neighbour in the max norm comes from a search over ranges of x and y, as many days share
a value such as zero; the number of points
strictly within that distance along each axis comes from ranks among the sorted values. The estimate ``psi(N) + psi(k) - mean(psi(nx + 1) + psi(ny + 1))``
(floored at 0) is then a grouped aggregate with a native digamma expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.operators.neighbours import nearest_neighbours, numbered
from daypanel.operators.ranks import value_counts_below

NOISE = 1e-10
ROWS_PER_RANGE = 512  # a range of both axes has few neighbours, so small ones cost little


def digamma(x: Column) -> Column:
    """Digamma for x > 0: shift by six with the recurrence, then the asymptotic series."""
    shift = F.lit(0.0)
    for i in range(6):
        shift = shift + 1.0 / (x + F.lit(float(i)))
    z = x + 6.0
    z2 = z * z
    series = F.log(z) - 0.5 / z - 1.0 / (12.0 * z2) + 1.0 / (120.0 * z2 * z2) - 1.0 / (252.0 * z2 * z2 * z2)
    return series - shift


def _unit_normal(seed: int, *cols: Column) -> Column:
    """A standard normal draw derived from a hash of ``cols`` (Box-Muller on two uniforms)."""
    mask = F.lit((1 << 53) - 1)
    u1 = (F.xxhash64(F.lit(seed), F.lit(1), *cols).bitwiseAND(mask).cast("double") + 1.0) / float(1 << 53)
    u2 = F.xxhash64(F.lit(seed), F.lit(2), *cols).bitwiseAND(mask).cast("double") / float(1 << 53)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * np.pi * u2)


def larger_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The maximum norm between the rows of two matrices."""
    far = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        gap = x[:, None] - y[None, :]
        np.maximum(far, np.abs(gap, out=gap), out=far)
    return far


def points_within(points: DataFrame, axis: str) -> DataFrame:
    """(``group``, ``row``, ``n_<axis>``): other points of the group strictly within ``eps`` on one axis.

    The ends of every interval are ranked among all values, which are sorted by range.
    """
    ends = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), end.cast("double").alias("at")) for side, end in
                               ((0, F.col(axis)), (1, F.col(axis) - F.col("eps")), (2, F.col(axis) + F.col("eps")))]))
    asked = points.select("group", "row", ends.alias("end")).select("group", "row", "end.*")
    ranks = value_counts_below(asked, ["group"], "at", counted=F.when(F.col("side") == 0, 1).otherwise(0))
    through = F.when(F.col("side") == 1, -F.col("n_below") - F.col("n_eq")).otherwise(F.col("n_below"))
    return asked.where("side > 0").join(ranks, ["group", "at"]).groupBy("group", "row").agg((F.sum(through) - 1).alias(f"n_{axis}"))


def mutual_information(df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str], k: int = 3,
                       seed: int = 0, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Kraskov estimate (first form, max norm) of I(feature; target) in nats, per feature."""
    cells = F.array(*[F.struct(F.lit(f).alias("group"), F.col(f).cast("double").alias("x")) for f in features])
    rows = numbered(df.select(*keys, *features, target), keys)
    long = rows.select("row", F.xxhash64(*keys).alias("key"), F.col(target).cast("double").alias("y"), F.explode(cells).alias("c"))
    long = long.select("row", "key", "y", "c.*").where("x is not null and y is not null")
    stats = long.groupBy("group").agg(*[f(c).alias(f"{n}{c}") for c in "xy" for n, f in (("s", F.stddev_pop), ("m", lambda c: F.avg(F.abs(c))))])

    def jittered(c: str, noise: Column) -> Column:
        spread = F.when(F.col(f"s{c}") > 0, F.col(f"s{c}")).otherwise(1.0)
        return (F.col(c) / spread + NOISE * F.greatest(F.lit(1.0), F.col(f"m{c}") / spread) * noise).alias(c)

    points = long.join(F.broadcast(stats), "group").select(  # one row for each feature
        "group", "row",
        jittered("x", _unit_normal(seed, F.col("key"), F.col("group"))), jittered("y", _unit_normal(seed + 7, F.col("key"))),
    ).withColumns({"position": F.col("x"), "value": F.lit(0.0)}).checkpoint()
    near = nearest_neighbours(points, points.drop("value"), ["x", "y"], larger_difference, k, rows_per_range, across="y")
    eps = near.groupBy("group", "row").agg(F.when(F.count("*") == k, F.max("distance")).alias("eps")).where("eps is not null")
    reached = points.join(eps, ["group", "row"]).checkpoint()
    counts = points_within(reached, "x").join(points_within(reached, "y"), ["group", "row"])
    s = counts.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.avg(digamma(F.col("n_x") + 1.0) + digamma(F.col("n_y") + 1.0)).alias("m")
    )
    score = digamma(F.col("n").cast("double")) + digamma(F.lit(float(k))) - F.col("m")
    return s.select(F.col("group").alias("feature"), F.greatest(score, F.lit(0.0)).alias("score"))
