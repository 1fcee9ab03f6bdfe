"""The daily forecast on a small log, and recurrent training continued from a stored state."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from daypanel.plans.forecast import day_after_last_run, forecast_next_mood
from daypanel.presets import TRAINING_FEATURES
from daypanel.sources.versions import read_current


def test_forecast_uses_only_last_runs_that_are_long(spark):
    # Made-up participants: "long" ends on a six-day run, "short" has one day after a gap.
    start = dt.date(2031, 3, 1)
    moods = [("long", i, float(i)) for i in range(6)] + [("short", i, 5.0) for i in (0, 1, 2, 3, 4, 5, 7)]
    log = spark.createDataFrame([(p, dt.datetime(2031, 3, 1 + i, 9), "mood", v) for p, i, v in moods],
                                "id string, time timestamp_ntz, variable string, value double")
    days = spark.createDataFrame([(p, start + dt.timedelta(i), start, v, *[2.0 * i] * len(TRAINING_FEATURES))
                                  for p, i, v in moods if i < 6],
                                 "id string, date date, run_start date, average_mood double, "
                                 + ", ".join(f"{c} double" for c in TRAINING_FEATURES))
    [row] = day_after_last_run(days, log).collect()
    assert (row["id"], row["date"]) == ("long", dt.date(2031, 3, 7))
    assert row["last_5day_average_mood"] == 3.0
    assert row["last_5day_attr4"] == 6.0


def test_forecast_rerun_changes_nothing(spark, small_dir, tmp_path):
    def run():
        rows = forecast_next_mood(spark, small_dir, state_dir=str(tmp_path)).orderBy("id").toPandas()
        return rows, read_current(spark, f"{tmp_path}/event_log").count()

    (first, log_size), (second, log_size_again) = run(), run()
    assert len(first) and first["id"].is_unique and first["predicted_mood"].notna().all()
    assert log_size == log_size_again
    assert second["id"].tolist() == first["id"].tolist()
    assert second["predicted_mood"].tolist() == pytest.approx(first["predicted_mood"].tolist())
