"""The weekly backtest: what a week's models learn, and the errors of the simple forecasts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from daypanel.operators.impute import missing_patterns
from daypanel.plans.backtest import backtest_mood_forecast, filled_as_of
from daypanel.plans.mood import TRAILING_MOOD_FORECAST_SQL
from tests.helpers import duckdb_frame

WEEK = dt.date(2031, 3, 10)


def run_days(spark, later: float):
    """Made-up days of two participants; ``later`` shifts all values from the tested week on."""
    rows = []
    for who, first in (("a", dt.date(2031, 3, 1)), ("b", dt.date(2031, 3, 7))):
        for k in range(12):
            day = first + dt.timedelta(days=k)
            x = float(k * 7 % 5) + (later if day >= WEEK else 0.0)
            rows.append((who, day, first, x, None if k % 4 == 1 else 2 * x + k % 2))
    return spark.createDataFrame(rows, "id string, date date, run_start date, x double, y double")


def test_later_days_change_nothing_before_the_week(spark):
    filled = []
    for later in (0.0, 100.0):
        days = run_days(spark, later)
        rows = filled_as_of(days, ["x", "y"], WEEK, missing_patterns(days, ["x", "y"]))
        assert rows.where("y is null").count() == 0 and rows.where("date >= '2031-03-17'").count() == 0
        filled.append(rows.where(f"date < '{WEEK}'").orderBy("id", "date").collect())
    assert filled[0] == filled[1] and len(filled[0]) == 12


def test_simple_forecasts_are_exact_and_every_day_is_predicted(spark, small_dir, tmp_path):
    got = backtest_mood_forecast(spark, small_dir, out_dir=str(tmp_path)).toPandas().set_index(["week_start", "model"])
    days = duckdb_frame(small_dir, TRAILING_MOOD_FORECAST_SQL)
    days["week"] = days["date"] - pd.to_timedelta(days["date"].dt.weekday, unit="D")
    predicted = 0
    for week, rows in days.groupby("week"):
        earlier = days[days["date"] < week]
        if earlier.empty:
            continue
        predicted += len(rows)
        for model, guess in (("trailing_mean", rows["last_5day_average_mood"]), ("training_mean", earlier["average_mood"].mean())):
            error = guess - rows["average_mood"]
            want = (len(earlier), len(rows), error.abs().mean(), (error**2).mean())
            assert tuple(got.loc[(week.date(), model)]) == pytest.approx(want)
        assert tuple(got.loc[(week.date(), "forest")])[:2] == (len(earlier), len(rows))
    stored = spark.read.parquet(str(tmp_path / "predictions"))
    assert stored.count() == 3 * predicted == stored.select("id", "date", "model").distinct().count()
    assert len(got) == 3 * got.reset_index()["week_start"].nunique()
