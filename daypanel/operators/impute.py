"""Imputation of missing daily means: chained Bayesian ridge regressions and nearest neighbours.

Iterative imputation (chained equations, van Buuren and Groothuis-Oudshoorn 2011) needs only
the second moments of each pattern of missing columns. From those few small matrices the driver
solves the Bayesian ridge regressions (evidence maximisation, MacKay 1992) of all rounds.

Neighbour imputation (Troyanskaya et al. 2001) takes the mean of the most similar rows that
have the value, found by an exact search over value ranges or within one participant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.operators.neighbours import ROWS_PER_RANGE, nearest_in_blocks, nearest_neighbours, numbered
from daypanel.session import checkpoint_dir

# Bayesian ridge defaults: Gamma priors on noise and weight precisions, iteration limits.
ALPHA_1 = ALPHA_2 = LAMBDA_1 = LAMBDA_2 = 1e-6
RIDGE_MAX_ITER = 300
RIDGE_TOL = 1e-3
EPS = np.finfo(np.float64).eps


def bayesian_ridge_from_moments(n: int, mean_x: np.ndarray, mean_y: float, gram: np.ndarray,
                                xy: np.ndarray, yy: float) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of Bayesian ridge regression from centred second moments.

    ``gram`` is X'X, ``xy`` X'y and ``yy`` y'y of the centred data. Returns (coef, intercept).
    """
    eig, vecs = np.linalg.eigh(gram)
    eig = np.clip(eig, 0.0, None)
    proj = vecs.T @ xy  # V' X'y
    var_y = yy / n if n else 0.0
    alpha = 1.0 / (var_y + EPS)
    lam = 1.0

    def solve(alpha: float, lam: float) -> np.ndarray:
        return vecs @ (proj / (eig + lam / alpha))

    coef_old = None
    for it in range(RIDGE_MAX_ITER):
        coef = solve(alpha, lam)
        sse = max(yy - 2.0 * coef @ xy + coef @ gram @ coef, 0.0)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * LAMBDA_1) / (float(np.sum(coef**2)) + 2 * LAMBDA_2)
        alpha = (n - gamma + 2 * ALPHA_1) / (sse + 2 * ALPHA_2)
        if coef_old is not None and np.sum(np.abs(coef_old - coef)) < RIDGE_TOL:
            break
        coef_old = coef
    coef = solve(alpha, lam)
    return coef, float(mean_y - mean_x @ coef)


Moments = dict[bytes, np.ndarray]


def pattern_moments(rows: DataFrame, columns: Sequence[str]) -> tuple[Moments, np.ndarray, float]:
    """(moments, origin, largest): second moments for each pattern of missing values, in one pass.

    A pattern has a byte per column, 1 where the value is missing. Its matrix holds the sums of all
    products of 1 and the columns' differences from ``origin``, missing ones as 0; ``largest`` is the
    largest absolute value. There are at most as many patterns as combinations of columns with nulls.
    """
    columns = list(columns)
    one = rows.select(*columns).first()
    origin = np.array([0.0 if v is None else float(v) for v in one or [0.0] * len(columns)])

    def partial(batches):
        found: dict[bytes, np.ndarray] = {}
        largest = 0.0
        for frame in batches:
            x = frame.to_numpy(float)
            largest = np.nanmax(np.abs(x), initial=largest)
            for pattern, held in by_pattern(x):
                z = np.column_stack([np.ones(len(held)), np.nan_to_num(x[held] - origin)])
                found[pattern] = found.get(pattern, 0.0) + z.T @ z
        if found:
            yield pd.DataFrame({"pattern": list(found), "moments": [m.ravel() for m in found.values()], "largest": largest})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.head(1).assign(moments=[np.sum(parts["moments"].to_list(), axis=0)], largest=parts["largest"].max())

    schema = "pattern binary, moments array<double>, largest double"
    sums = rows.select(*columns).mapInPandas(partial, schema).groupBy("pattern").applyInPandas(added, schema).collect()
    size = len(columns) + 1
    moments = {bytes(r["pattern"]): np.array(r["moments"]).reshape(size, size) for r in sums}
    return moments, origin, max((r["largest"] for r in sums), default=0.0)


def by_pattern(x: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
    """Each pattern of missing values with the numbers of the rows that have it."""
    patterns, which = np.unique(np.isnan(x).astype(np.uint8), axis=0, return_inverse=True)
    return [(p.tobytes(), np.flatnonzero(which.ravel() == k)) for k, p in enumerate(patterns)]


def chained_rounds(moments: Moments, n_columns: int, max_rounds: int) -> list[dict[bytes, np.ndarray]]:
    """For each round, the first being the start, each pattern's map from (1, observed values) to complete rows.

    A filled cell is a linear function of the row's observed cells, so all regressions of all
    rounds follow from the patterns' second moments.
    """
    total = sum(moments.values())
    missing = {p: np.frombuffer(p, np.uint8).astype(bool) for p in moments}
    n_missing = sum(missing[p] * m[0, 0] for p, m in moments.items())
    means = total[0, 1:] / np.maximum(total[0, 0] - n_missing, 1)
    maps = {}
    for p, gone in missing.items():
        maps[p] = np.diag(np.concatenate([[1.0], ~gone]))
        maps[p][1:, 0] = np.where(gone, means, 0.0)
    rounds = [maps]
    order = sorted(np.flatnonzero(np.any(list(missing.values()), axis=0)), key=lambda c: (n_missing[c], c))
    for _ in range(max_rounds):
        maps = {p: m.copy() for p, m in maps.items()}
        for c in order:
            s = sum((maps[p] @ m @ maps[p].T for p, m in moments.items() if not missing[p][c]), np.zeros_like(total))
            n = max(s[0, 0], 1.0)
            mean = s[0, 1:] / n
            centred = s[1:, 1:] - n * np.outer(mean, mean)
            others = np.arange(n_columns) != c
            weights, intercept = bayesian_ridge_from_moments(
                int(s[0, 0]), mean[others], mean[c], centred[np.ix_(others, others)], centred[others, c], centred[c, c]
            )
            line = np.concatenate([[intercept], np.insert(weights, c, 0.0)])
            for p in maps:
                if missing[p][c]:
                    maps[p][c + 1] = line @ maps[p]
        rounds.append(maps)
    return rounds


def missing_patterns(rows: DataFrame, columns: Sequence[str]) -> set[bytes]:
    """Which of ``columns`` are missing together in ``rows``: a byte per column, 1 where the value is missing."""
    gone = F.array(*[F.col(c).isNull().cast("int") for c in columns])
    return {bytes(r[0]) for r in rows.select(gone).distinct().collect()}


def fit_iterative(df: DataFrame, columns: Sequence[str], max_rounds: int = 10, tol: float = 1e-3,
                  patterns: set[bytes] = frozenset()) -> Callable[[DataFrame], DataFrame]:
    """Learn chained Bayesian ridge imputation from ``df``; the result fills the nulls of any rows.

    ``patterns`` are the ``missing_patterns`` of the rows to fill, if these are others than ``df``.
    ``impute_iterative`` tells the method. ``df`` is read twice, so it should be stored.
    """
    columns = list(columns)
    moments, origin, largest = pattern_moments(df, columns)
    moments |= {p: np.zeros((len(columns) + 1,) * 2) for p in patterns if p not in moments}
    gone = [c for k, c in enumerate(columns) if any(p[k] for p in moments)]
    if not gone:
        return lambda rows: rows
    rounds = chained_rounds(moments, len(columns), max_rounds)

    def filled(x: np.ndarray, maps: dict[bytes, np.ndarray]) -> np.ndarray:
        out = x.copy()
        for pattern, held in by_pattern(x):
            row = np.column_stack([np.ones(len(held)), np.nan_to_num(x[held] - origin)])
            out[held] = np.where(np.isnan(x[held]), (row @ maps[pattern].T)[:, 1:] + origin, x[held])
        return out

    def changes(batches):
        most = np.zeros(len(rounds) - 1)
        for frame in batches:
            steps = [filled(frame.to_numpy(float), maps) for maps in rounds]
            most = np.maximum(most, [np.abs(b - a).max(initial=0.0) for a, b in zip(steps, steps[1:])])
        yield pd.DataFrame({"round": range(len(most)), "change": most})

    with_gaps = df.select(*columns).where(" or ".join(f"`{c}` is null" for c in gone))
    changed = with_gaps.mapInPandas(changes, "round int, change double").groupBy("round").agg(F.max("change").alias("change"))
    settled = changed.where(F.col("change") < tol * largest).agg(F.min("round")).first()[0]
    last = rounds[-1] if settled is None else rounds[settled + 1]

    def complete(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(filled(frame.to_numpy(float), last), columns=columns)[gone]

    def fill(rows: DataFrame) -> DataFrame:
        cells = F.pandas_udf(complete, ", ".join(f"`{c}` double" for c in gone))(F.struct(*columns)).alias("_filled")
        held = rows.select("*", cells)
        return held.select(*(F.col(f"_filled.{c}").alias(c) if c in gone else c for c in rows.columns))

    return fill


def impute_iterative(df: DataFrame, columns: Sequence[str], keys: Sequence[str], max_rounds: int = 10,
                     tol: float = 1e-3) -> DataFrame:
    """Chained Bayesian ridge imputation of ``columns`` (the full predictor matrix).

    Nulls are first filled with column means; columns with nulls are visited in ascending
    order of null count (ties in the given order); each is regressed on all other columns
    over its observed rows, and its null cells are replaced by the predictions. Rounds stop
    after ``max_rounds`` or once the largest change of a filled cell falls below ``tol``
    times the largest absolute observed value. Observed cells never change.

    One pass over the rows gathers their moments, from which all rounds are solved; a second one
    measures what each round changes; the last fills the cells.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return fit_iterative(df, columns, max_rounds, tol)(df)


def shared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``sqrt(p / m * sum of squared differences)`` over the m of p coordinates that two rows both have."""
    total, shared = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)))
    gaps = np.isnan(a).any(axis=0) | np.isnan(b).any(axis=0)
    shared += np.count_nonzero(~gaps)
    for x, y, some_missing in zip(a.T, b.T, gaps):
        gap = x[:, None] - y[None, :]
        if some_missing:
            both = ~np.isnan(gap)
            shared += both
            gap[~both] = 0.0
        gap *= gap
        total += gap
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(shared > 0, np.sqrt(a.shape[1] / shared * total), np.inf)


def widest_direction(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Weights of unit length for the complete ``columns`` along which the rows differ most."""
    if not columns:
        return {}
    moments = sum(pattern_moments(rows, columns)[0].values())
    mean = moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)
    return dict(zip(columns, map(float, np.linalg.eigh(spread)[1][:, -1])))


def impute_knn(df: DataFrame, columns: Sequence[str], targets: Sequence[str], keys: Sequence[str], k: int = 5,
               block: str | None = None, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fill nulls of ``targets`` with the mean of the ``k`` nearest donors having that value.

    Distance over the coordinates both rows have: ``sqrt(p / m * sum of squared differences)``
    (``m`` shared, ``p`` all columns); donors sharing nothing are skipped; equal distances
    are ordered by ``keys``. With no donor the column mean is used. ``block`` restricts
    donors to rows with the same value of that column (e.g. the participant); its fallback
    is the mean within the block, then the overall mean.

    Without ``block``, donors are searched by ranges of the direction in which the columns without
    nulls differ most: rows that lie further apart there than the k-th donor found are never
    compared. If every column has nulls, all rows are.
    """
    columns, targets, keys = list(columns), list(targets), list(keys)
    rows = numbered(df.select(*keys, *columns), keys)
    counts = rows.agg(F.count("*").alias("_n"), *[F.count(c).alias(c) for c in columns]).first()
    missing = [t for t in targets if counts[t] < counts["_n"]]
    if not missing:
        return rows.select(*keys, *columns)
    weights = {} if block else widest_direction(rows, [c for c in columns if counts[c] == counts["_n"]])
    position = sum((F.col(c) * w for c, w in weights.items()), F.lit(0.0))
    cells = F.explode(F.array(*[F.struct(F.lit(t).alias("group"), F.col(t).cast("double").alias("value")) for t in missing]))
    inside = [F.col(block).cast("string").alias("_block")] if block else []
    long = rows.select("row", *inside, position.alias("position"), *columns, cells.alias("_c")).select("*", "_c.*").drop("_c")
    donors, recipients = long.where("value is not null"), long.where("value is null").drop("value")
    if block:
        found = nearest_in_blocks(donors, recipients, ["_block", "group"], columns, shared_distance, k)
    else:
        found = nearest_neighbours(donors, recipients, columns, shared_distance, k, rows_per_range)
    fills = found.groupBy("row").pivot("group", missing).agg(F.avg("value"))
    out = rows.join(fills.withColumnsRenamed({t: f"_near_{t}" for t in missing}), "row", "left")
    out = out.crossJoin(F.broadcast(rows.agg(*[F.avg(t).alias(f"_all_{t}") for t in missing])))  # one row
    if block:
        out = out.join(rows.groupBy(block).agg(*[F.avg(t).alias(f"_own_{t}") for t in missing]), block, "left")
    steps = ["_near_", "_own_", "_all_"] if block else ["_near_", "_all_"]
    return out.withColumns({t: F.coalesce(t, *[f"{s}{t}" for s in steps]) for t in missing}).select(*keys, *columns)
