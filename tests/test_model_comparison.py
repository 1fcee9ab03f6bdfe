"""Dealing participants into folds, and the comparison of mood models on unseen participants."""

from __future__ import annotations

import pytest
from daypanel.plans.comparison import compare_mood_models, prepared_for
from daypanel.plans.mood import TRAILING_MOOD_FORECAST_SQL
from daypanel.presets import PANEL_COLUMN_ORDER
from tests.helpers import duckdb_frame


def test_gaps_of_other_folds_are_filled_without_the_tested_one(spark):
    columns = PANEL_COLUMN_ORDER[1:]
    filled = []
    for shift in (0.0, 50.0):  # added to all values of fold 0
        rows = [
            (f"p{k % 4}", k, k % 2, 7.0, *[None if c == "average_arousal" and k % 5 == 2 else (k * (j + 2)) % 11 + shift * (k % 2 == 0)
                                          for j, c in enumerate(columns)])
            for k in range(40)
        ]
        days = spark.createDataFrame(rows, f"id string, day int, fold int, average_mood double, {', '.join(f'{c} double' for c in columns)}")
        pattern = bytes(int(c == "average_arousal") for c in columns)
        ready = prepared_for(0, days, columns, {pattern, bytes(len(columns))})
        assert ready.where("average_arousal is null").count() == 0
        filled.append([r.average_arousal for r in ready.where("fold = 1").orderBy("day").collect()])
    assert filled[0] == filled[1]


def test_models_are_compared_on_the_same_days(spark, small_dir, tmp_path):
    got = compare_mood_models(spark, small_dir, epochs=1, out_dir=str(tmp_path)).toPandas().set_index("model")
    days = duckdb_frame(small_dir, TRAILING_MOOD_FORECAST_SQL)
    error = days["last_5day_average_mood"] - days["average_mood"]
    assert tuple(got.loc["trailing_mean"]) == pytest.approx((len(days), error.abs().mean(), (error**2).mean()))
    assert sorted(got.index) == ["forest", "network", "trailing_mean", "training_mean"] and set(got["n_days"]) == {len(days)}
    stored = spark.read.parquet(str(tmp_path / "predictions"))
    assert stored.select("id", "date", "model").distinct().count() == stored.count() == 4 * len(days)
