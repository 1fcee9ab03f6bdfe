"""Rank correlation of a daily target with earlier values of other columns, per participant."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_ranks(x: np.ndarray) -> np.ndarray:
    """Rank of each value from 1; equal values share the mean of their ranks."""
    _, which, counts = np.unique(x, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2.0)[which.ravel()]


def rank_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Pearson correlation of the mean ranks; None for fewer than two pairs or a constant side."""
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return None
    a, b = (r - r.mean() for r in (mean_ranks(x), mean_ranks(y)))
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def lagged_correlations(panel: DataFrame, columns: Sequence[str], target: str, lags: Sequence[int]) -> DataFrame:
    """(``id``, ``daily_column``, ``lag``, ``n_days``, ``rho``): how a column goes with the target ``lag`` days later.

    ``panel`` has one row per participant and day. A day counts if it has the target and the day
    exactly ``lag`` calendar days before has the column; combinations without such days are left
    out. Each participant's days, which the length of the study bounds, are one group.
    """
    columns, lags = list(columns), list(lags)

    def correlate(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        day, values, mood = days["day"].to_numpy(), days[columns].to_numpy(float), days["_target"].to_numpy(float)
        rows = []
        for lag in lags:
            at = np.searchsorted(day, day - lag)  # never past the end, since lags are not negative
            paired = (day[at] == day - lag) & ~np.isnan(mood)
            earlier, later = values[at[paired]], mood[paired]
            for k, column in enumerate(columns):
                held = ~np.isnan(earlier[:, k])
                if held.any():
                    rows.append((days["id"].iloc[0], column, lag, int(held.sum()), rank_correlation(earlier[held, k], later[held])))
        return pd.DataFrame(rows, columns=["id", "daily_column", "lag", "n_days", "rho"])

    days = panel.select("id", F.unix_date("date").alias("day"), F.col(target).alias("_target"), *columns)
    return days.groupBy("id").applyInPandas(correlate, "id string, daily_column string, lag int, n_days long, rho double")
