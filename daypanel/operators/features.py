"""Feature transforms: scaling, z-scores, shifted targets, quantile classes, rank correlation.

Statistics (minimum, maximum, mean, deviation, quantile edges) are computed by one
aggregate and joined back as a one-row table, so the plan has no driver round trip and
the statistic row is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edge_array
from daypanel.operators.ranks import counts_below, exact_quantiles
from daypanel.session import checkpoint_dir

# Quantile probabilities whose values become class edges (duplicates removed).
QUANTILE_CLASS_PROBS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.55, 0.6, 0.7, 0.8, 0.9, 1.0]


class MinMaxScalerModel:
    """Fitted minimum and maximum per column; a column with ``lo == hi`` scales to 0."""

    def __init__(self, stats: DataFrame, columns: Sequence[str]):
        self.stats = stats
        self.columns = list(columns)

    def transform(self, df: DataFrame) -> DataFrame:
        joined = df.crossJoin(F.broadcast(self.stats))
        scaled = {}
        for c in self.columns:
            lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
            scaled[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
                (F.col(c) - lo) / (hi - lo)
            )
        return joined.withColumns(scaled).drop(*[f"_lo_{c}" for c in self.columns], *[f"_hi_{c}" for c in self.columns])


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> MinMaxScalerModel:
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    return MinMaxScalerModel(df.agg(*aggs), columns)


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to [0, 1] by its min and max over non-null cells; nulls stay null."""
    return fit_minmax(df, columns).transform(df)


def standardize(df: DataFrame, column: str, out: str) -> DataFrame:
    """Z-score with the sample deviation; null when the deviation is 0 or undefined."""
    stats = df.agg(F.avg(column).alias("_m"), F.stddev_samp(column).alias("_s"))
    z = F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(None).cast("double")).otherwise(
        (F.col(column) - F.col("_m")) / F.col("_s")
    )
    return df.crossJoin(F.broadcast(stats)).withColumn(out, z).drop("_m", "_s")


def shifted_target(daily: DataFrame, value: str, out: str, horizon: int = 1) -> DataFrame:
    """Re-key a daily value by ``horizon`` calendar days: day d carries the value of d + horizon.

    Calendar days, not rows: a gap in the days is not jumped over (unlike ``lead``).
    """
    return daily.select("id", F.date_sub("date", horizon).alias("date"), F.col(value).alias(out))


def quantile_edges(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """One row holding ``edges``: the quantiles of ``column``, duplicates removed, ascending."""
    q = exact_quantiles(df, [], column, probs)
    return q.select(F.array_sort(F.array_distinct(F.array(*[F.col(f"q_{i}") for i in range(len(probs))]))).alias("edges"))


def bin_by_quantiles(df: DataFrame, column: str, edges: DataFrame, out: str) -> DataFrame:
    """Classes from the column's own ``quantile_edges``; every value inside gets a class."""
    return df.crossJoin(F.broadcast(edges)).withColumn(out, bin_by_edge_array(column, F.col("edges"))).drop("edges")


FREQUENT = 1000  # values with at least a thousandth of all rows are frequent


def spearman_pairs(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Spearman correlation of every ordered pair of columns over rows where both are non-null.

    Which rows a pair uses depends only on which of its two columns have nulls, so values are
    counted and ranked once for all those sets of rows. Ranks are exact. Frequent values, such as
    the zeros of days without use, get theirs from a small table that every task holds, so no task
    gathers them; other values are joined. One pass then adds up the products of all pairs of
    ranks, each taken from the mean rank of its set.
    """
    columns = list(columns)
    checkpoint_dir(df.sparkSession)
    numbers = {c: F.col(c).cast("double") for c in columns}
    rows = df.select(*[n.alias(str(k)) for k, n in enumerate(numbers.values())], F.monotonically_increasing_id().alias("row")).checkpoint()
    filled = rows.agg(F.count("*").alias("all"), *[F.count(str(k)).alias(str(k)) for k in range(len(columns))]).first()
    nullable = {c for k, c in enumerate(columns) if filled[str(k)] < filled["all"]}
    wanted = list(pairs) if pairs is not None else [(a, b) for a in columns for b in columns]
    needed = {(a, b): frozenset({a, b} & nullable) for a, b in wanted}
    sets = list(dict.fromkeys(needed.values()))

    def inside(need: frozenset[str]) -> Column:
        return reduce(and_, [F.col(str(columns.index(c))).isNotNull() for c in sorted(need)], F.lit(True))

    flags = F.array(*[inside(s) for s in sets]).alias("inside")
    cells = F.posexplode(F.array(*[str(k) for k in range(len(columns))])).alias("column", "value")
    long = rows.select("row", flags, cells).where("value is not null")
    names = {f"n{j}": (f"below{j}", f"all{j}") for j in range(len(sets))}
    counts = long.groupBy("column", "value").agg(*[F.count_if(F.col("inside")[j]).alias(c) for j, c in enumerate(names)])
    away = F.array(*[F.col(b) + (F.col(c) - F.col(n)) / 2.0 for c, (b, n) in names.items()]).alias("away")  # from the mean rank
    held = reduce(add, [F.col(c) for c in names])
    ranks = counts_below(counts, ["column"], "value", names).select(
        "column", "value", away, (held * FREQUENT >= filled["all"]).alias("frequent")
    ).checkpoint()

    frequent = F.broadcast(ranks.where("frequent").select("column", "value", F.col("away").alias("known")))
    met = long.join(frequent, ["column", "value"], "left")
    rare = met.where("known is null").drop("known").join(ranks.where("not frequent").drop("frequent"), ["column", "value"])
    ranked = met.where("known is not null").withColumnRenamed("known", "away").unionByName(rare)
    ranked = ranked.select("row", "column", F.zip_with("away", "inside", lambda r, i: F.when(i, r).otherwise(0.0)).alias("away"))
    wide = ranked.groupBy("row").pivot("column", list(range(len(columns)))).agg(F.first("away")).drop("row")
    wide = wide.select(*[F.coalesce(c, F.array(*[F.lit(0.0)] * len(sets))).alias(c) for c in wide.columns])

    def products(batches):
        total = np.zeros((len(sets), len(columns), len(columns)))
        for batch in batches:
            ranks = np.stack([c.flatten().to_numpy().reshape(-1, len(sets)).T for c in batch.columns])
            total += np.einsum("asr,bsr->sab", ranks, ranks, optimize=True)
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "product": total.ravel()})

    sums = np.zeros(len(sets) * len(columns) ** 2)
    for r in wide.mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product").alias("sum")).collect():
        sums[r["at"]] = r["sum"]
    sums = sums.reshape(len(sets), len(columns), len(columns))
    sizes = rows.agg(*[F.count_if(inside(s)).alias(str(j)) for j, s in enumerate(sets)]).first()
    out = []
    for (a, b), need in needed.items():
        j, x, y = sets.index(need), columns.index(a), columns.index(b)
        spread = float(np.sqrt(sums[j, x, x]) * np.sqrt(sums[j, y, y]))
        rho = None if spread == 0 else 1.0 if a == b else float(sums[j, x, y]) / spread
        out.append((a, b, sizes[str(j)], rho))
    return df.sparkSession.createDataFrame(out, "column_a string, column_b string, n_pairs long, rho double")
