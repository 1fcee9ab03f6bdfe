"""The clean log, time in use and lagged correlations on small hand-made readings."""

from __future__ import annotations

import datetime as dt

import pytest

from daypanel.operators.lags import lagged_correlations
from daypanel.operators.readings import judge_readings, time_in_use
from daypanel.plans import cleaning
from daypanel.sources.tables import READINGS_SCHEMA

DAY = dt.datetime(2031, 3, 1)


def log(spark, rows):
    """Readings (participant, hour of the day, variable, value, minutes until stored), made up for the tests."""
    filled = [
        (k, who, DAY + dt.timedelta(hours=hour), name, value, DAY + dt.timedelta(days=1, minutes=late))
        for k, (who, hour, name, value, late) in enumerate(rows)
    ]
    return spark.createDataFrame(filled, READINGS_SCHEMA)


def test_reasons_for_leaving_readings_out(spark):
    declared = spark.createDataFrame([("mood",), ("appCat.game",), ("Screen",), ("SCREEN",)], "variable string")
    cases = [
        (("a", 9, " Mood\t", 7.0, 0), "mood", "repeated"),
        (("a", 9, "mood", 8.0, 5), "mood", None),
        (("a", 9, "MOOD", None, 9), "mood", "repeated"),
        (("a", 10, "mood", None, 0), "mood", None),
        (("a", 9, "appcat.game", 0.0, 0), "appCat.game", "invalid duration"),
        (("a", 9, "appcat.game", 3.0, 0), "appCat.game", None),
        (("a", 9, "appCat.game", None, 0), "appCat.game", "invalid duration"),
        (("a", 9, "appCat.sport", 3.0, 0), None, "unknown variable"),
        (("a", 9, "appCat.sport", 3.0, 0), None, "unknown variable"),
        (("a", 9, "Screen", 3.0, 0), "Screen", None),
        (("a", 9, "screen", 3.0, 0), "SCREEN", None),
        (("b", 9, "mood", 1.0, 0), "mood", "repeated"),
        (("b", 9, "mood", 2.0, 0), "mood", None),
    ]
    got = judge_readings(log(spark, [c[0] for c in cases]), declared).orderBy("row_no").collect()
    assert [(r.declared, r.reason) for r in got] == [c[1:] for c in cases]


def test_clean_log_accounts_for_every_reading_and_stays_as_it_is(spark, odd_dir, tmp_path):
    clean = cleaning.clean_event_log(spark, odd_dir, str(tmp_path / "first"))
    stored = spark.read.parquet(str(tmp_path / "first/readings"))
    raw = spark.read.parquet(f"{odd_dir}/readings.parquet")
    assert stored.count() == raw.count()
    shares = {r.reason: r.pct_rejected for r in spark.read.parquet(str(tmp_path / "first/rejections")).collect()}
    assert shares.pop("ALL") == pytest.approx(100 * (1 - clean.count() / raw.count())) == pytest.approx(sum(shares.values()))
    again = judge_readings(clean, spark.read.parquet(f"{odd_dir}/variable_specs.parquet"))
    assert again.where("reason is not null or declared <> variable").count() == 0


def test_overlaps_count_once_and_midnight_parts_use(spark):
    rows = [("a", 10, "appCat.game", 600.0, 0), ("a", 10 + 5 / 60, "appCat.game", 600.0, 0)]  # overlap by half
    rows += [("b", 23.5, "appCat.game", 99_999.0, 0)] * 2 + [("b", 12, "appcat.game", 60.0, 0)]  # capped at three hours, twice
    rows += [("c", 23, "appCat.game", 3600.0, 0), ("c", 1, "appCat.game", -5.0, 0), ("c", 2, "appCat.game", None, 0)]
    got = {(r.id, r.date.day): (r.app_seconds, r.in_use_seconds) for r in time_in_use(log(spark, rows)).collect()}
    assert got == {("a", 1): (1200, 900), ("b", 1): (3600, 1800), ("b", 2): (18000, 9000), ("c", 1): (3600, 3600)}


def test_lagged_correlations_skip_gaps(spark):
    days = [("a", d, m, None if d == 3 else float(d)) for d, m in ((1, 6.0), (2, 7.0), (3, 9.0), (4, 8.0), (9, 5.0))]
    panel = spark.createDataFrame([(i, dt.date(2031, 3, d), m, x) for i, d, m, x in days], "id string, date date, mood double, x double")
    got = {(r.daily_column, r.lag): (r.n_days, r.rho) for r in lagged_correlations(panel, ["mood", "x"], "mood", range(3)).collect()}
    assert got["mood", 1] == (3, pytest.approx(0.5))
    assert got["x", 1] == (2, pytest.approx(1.0))
    assert got["x", 0] == (4, pytest.approx(-0.2))
    assert got["mood", 2] == (2, pytest.approx(-1.0))
