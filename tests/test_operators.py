"""Hand-made cases for the operators: class edges, rounding, runs, windows, caps, audits, splits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges, round_half_even_label
from daypanel.operators import features as feat
from daypanel.operators import profile as prof
from daypanel.operators.panel import cap_columns, daily_cells, daily_features, panel_from_cells
from daypanel.operators.readings import drop_invalid_readings, usage_intervals
from daypanel.operators.runs import keep_long_runs, segment_runs, sliding_sequences, trailing_mood_forecast
from daypanel.plans.common import spec
from daypanel.presets import MOOD_CLASS_EDGES, PanelSpec, SpecRow
from daypanel.sources.tables import READINGS_SCHEMA, read_readings

D0 = dt.date(2031, 3, 1)


def readings(spark, rows):
    """rows: (row_no, id, 'YYYY-MM-DD HH:MM:SS', variable, value)."""
    data = [(r, i, dt.datetime.fromisoformat(t), v, x, dt.datetime.fromisoformat(t)) for r, i, t, v, x in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def mood_days(spark, values_by_day, pid="P1", start=D0):
    rows = []
    for k, (offset, value) in enumerate(values_by_day):
        day = start + dt.timedelta(days=offset)
        rows.append((k, pid, f"{day} 12:00:00", "mood", value))
    return rows


def test_class_edges(spark):
    df = spark.createDataFrame([(x,) for x in [2.9, 3.0, 6.45, 6.46, 9.4, None]], "x double")
    got = [r[0] for r in df.select(bin_by_edges("x", MOOD_CLASS_EDGES)).collect()]
    assert got == [None, 1, 1, 2, None, None]


def test_half_point_labels_round_ties_to_even(spark):
    df = spark.createDataFrame([(6.25,), (6.75,), (7.1,), (8.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even_label("x")).collect()] == ["6.0", "7.0", "7.0", "8.5"]


def test_trailing_mean_example(spark):
    moods = [6.2, 6.4, 6.8, 6.0, 6.75, 6.6, 7.0]
    log = readings(spark, mood_days(spark, list(enumerate(moods))))
    got = trailing_mood_forecast(log).orderBy("date").collect()
    assert [round(r["last_5day_average_mood"], 2) for r in got] == [6.43, 6.51]
    assert [r["average_mood"] for r in got] == [6.6, 7.0]


def test_runs_split_participants_and_keep_six_days(spark):
    # P1 ends on day 2, P2 starts on day 3: two runs, never merged.
    rows = mood_days(spark, [(0, 7.0), (1, 7.0), (2, 7.0)], "P1") + [
        (100 + r, "P2", t, v, x) for r, _, t, v, x in mood_days(spark, [(3, 7.0), (4, 7.0)], "P2")
    ]
    log = readings(spark, rows)
    days = log.groupBy("id", F.to_date("time").alias("date")).agg(F.avg("value").alias("average_mood"))
    runs = segment_runs(days).select("id", "run_start", "run_length").distinct().collect()
    assert sorted((r["id"], r["run_length"]) for r in runs) == [("P1", 3), ("P2", 2)]


@pytest.mark.parametrize("length,kept,sequences", [(5, 0, 0), (6, 6, 1), (7, 7, 2)])
def test_long_runs_and_sequences(spark, length, kept, sequences):
    log = readings(spark, mood_days(spark, [(d, 7.0) for d in range(length)]))
    days = log.groupBy("id", F.to_date("time").alias("date")).agg(F.avg("value").alias("average_mood"))
    runs = keep_long_runs(segment_runs(days))
    assert runs.count() == kept
    assert sliding_sequences(runs, ["average_mood"]).count() == sequences


def test_validity_rule(spark):
    log = readings(spark, [
        (1, "P", "2031-03-01 10:00:00", "appCat.game", -1.0),
        (2, "P", "2031-03-01 10:00:00", "appCat.game", 0.0),
        (3, "P", "2031-03-01 10:00:00", "appCat.game", None),
        (4, "P", "2031-03-01 10:00:00", "appCat.game", 0.5),
        (5, "P", "2031-03-01 10:00:00", "circumplex.arousal", -2.0),
        (6, "P", "2031-03-01 10:00:00", "circumplex.arousal", None),
        (7, "P", "2031-03-01 10:00:00", "appcat.game", -5.0),
    ])
    assert sorted(r[0] for r in drop_invalid_readings(log).select("row_no").collect()) == [4, 5, 6, 7]


def test_caps_keep_nulls(spark):
    df = spark.createDataFrame([(129.0,), (131.0,), (None,)], "t double")
    assert [r[0] for r in cap_columns(df, {"t": 130.0}).collect()] == [129.0, 130.0, None]


def test_daily_features_mood_only_day(spark):
    spec = PanelSpec((SpecRow("mood", "average_mood", "mean", None, "target"),
                      SpecRow("circumplex.arousal", "average_arousal", "mean", None, None),
                      SpecRow("sms", "total_sms", "sum", None, None)))
    log = readings(spark, [(1, "P", "2031-03-01 10:00:00", "mood", 7.0)])
    row = daily_features(log, spec).first()
    assert (row["average_mood"], row["average_arousal"], row["total_sms"]) == (7.0, None, 0.0)


def test_panel_from_cells_equals_the_one_from_readings(spark, odd_dir):
    log = read_readings(spark, odd_dir)
    panel_spec = spec(spark, odd_dir)
    direct = daily_features(drop_invalid_readings(log), panel_spec)
    cells = panel_from_cells(daily_cells(log), panel_spec)
    rounded = [F.round(c, 6).alias(c) if t == "double" else c for c, t in direct.dtypes]
    assert cells.count() == direct.count() > 0
    assert cells.select(*rounded).exceptAll(direct.select(*rounded)).isEmpty()


def test_usage_interval_wraps_midnight(spark):
    log = readings(spark, [(1, "P", "2031-03-01 23:59:30", "appCat.social", 45.5)])
    r = usage_intervals(log).first()
    assert (r["start_code"], r["end_code"], r["seq"]) == (2359, 0, 1)


def test_histogram_of_constant_series(spark):
    df = spark.createDataFrame([("v", 1.0)] * 4, "variable string, value double")
    h = prof.histogram(df, "variable", "value", 30).orderBy("bin").collect()
    assert len(h) == 30 and h[0]["bin_start"] == 0.5 and math.isclose(h[-1]["bin_end"], 1.5)
    assert sum(r["count"] for r in h) == 4


def test_threshold_audit_counts(spark):
    log = readings(spark, [
        (1, "P", "2031-03-01 10:00:00", "appCat.a", -1.0),
        (2, "P", "2031-03-01 10:00:00", "appCat.a", 0.5),
        (3, "P", "2031-03-01 10:00:00", "appCat.a", 10800.0),
        (4, "P", "2031-03-01 10:00:00", "appCat.a", 10801.0),
        (5, "P", "2031-03-01 10:00:00", "appCat.b", 5.0),
    ])
    rows = prof.threshold_audit(log).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["variable"], r["total_cnt"], r["n_neg"], r["n_small"], r["n_large"]) == ("appCat.a", 4, 1, 2, 1)


def test_spearman_example_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 5.0), (2, 2.0, 3.0, 5.0), (3, 2.0, 2.0, 5.0), (4, 4.0, 4.0, 5.0)],
                               "k int, a double, b double, c double")
    rows = {(r["column_a"], r["column_b"]): r["rho"] for r in feat.spearman_pairs(df, ["a", "b", "c"]).collect()}
    assert math.isclose(rows[("a", "b")], 0.948683, abs_tol=1e-6)
    assert rows[("a", "b")] == rows[("b", "a")]
    assert rows[("a", "c")] is None and rows[("a", "a")] == 1.0


def test_spearman_with_gaps_and_frequent_values_equals_pandas(spark):
    rng = np.random.default_rng(8)
    frame = pd.DataFrame(rng.normal(size=(1500, 4)).round(3), columns=list("abcd"))
    frame["b"] = np.where(rng.random(1500) < 0.7, 0.0, frame["b"] + frame["a"])
    frame.loc[rng.random(1500) < 0.2, "c"] = np.nan
    frame.loc[rng.random(1500) < 0.3, "d"] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in frame.to_numpy()]
    found = feat.spearman_pairs(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd")).collect()
    want = frame.corr("spearman")
    assert len(found) == 16
    for r in found:
        assert r.n_pairs == frame[[r.column_a, r.column_b]].dropna().shape[0]
        assert math.isclose(r.rho, want.loc[r.column_a, r.column_b], abs_tol=1e-12)


def test_minmax_scale(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.0), (3, 6.0, 3.0), (4, None, 3.0)], "k int, x double, c double")
    out = feat.minmax_scale(df, ["x", "c"]).orderBy("k").collect()
    assert [r["x"] for r in out] == [0.0, 0.5, 1.0, None]
    assert [r["c"] for r in out] == [0.0, 0.0, 0.0, 0.0]


def test_dataset_summary_of_a_few_rows_and_of_none(spark):
    rows = [(0, "P1", "2031-03-01 10:00:00", "mood", 7.0), (1, "P1", "2031-03-01 11:00:00", "mood", None),
            (2, "P2", "2031-03-01 10:00:00", "screen", 1.0), (3, "P2", "2031-03-04 10:00:00", "mood", 1.0)]
    summary = prof.dataset_summary(readings(spark, rows))
    assert tuple(summary.first()) == (4, 2, 2, 3, 2, D0, dt.date(2031, 3, 4))
    assert "Expand" not in summary._jdf.queryExecution().executedPlan().toString()
    assert tuple(prof.dataset_summary(readings(spark, rows).limit(0)).first()) == (0, 0, 0, 0, 0, None, None)


def test_csv_event_log_reader_reads_missing_values_as_null(spark, tmp_path):
    # Made-up export rows for the test.
    path = tmp_path / "log.csv"
    path.write_text(
        '"","id","time","variable","value"\n'
        '"1","P1","2031-03-01 10:00:00.250","mood",NA\n'
        '"2","P1","2031-03-01T11:00:00","mood",\n'
        '"3","P1","2031-03-01 12:00:00","mood",NaN\n'
        '"4","P1","2031-03-01 13:00:00","mood",1\n'
    )
    from daypanel.sources.tables import read_event_log_csv

    rows = read_event_log_csv(spark, str(path)).orderBy("row_no").collect()
    assert [r["value"] for r in rows] == [None, None, None, 1.0]
    assert rows[0]["time"] == dt.datetime(2031, 3, 1, 10, 0, 0, 250000)
    assert rows[1]["time"] == dt.datetime(2031, 3, 1, 11, 0, 0)
