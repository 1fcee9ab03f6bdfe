"""Checks of the fitted operators against brute-force NumPy versions written from their definitions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from daypanel.operators.impute import bayesian_ridge_from_moments, impute_iterative, impute_knn
from daypanel.operators.information import mutual_information
from daypanel.plans import experiments
from daypanel.sources.export_files import distinct_lines, parse_lines, split_valid


def brute_knn(frame: pd.DataFrame, columns, targets, k=5, block=None):
    x = frame[columns].to_numpy(dtype=float)
    keys = list(zip(frame["id"], frame["date"]))
    p = len(columns)
    out = frame.copy()
    for t in targets:
        ti = columns.index(t)
        for r in range(len(x)):
            if not np.isnan(x[r, ti]):
                continue
            cands = []
            for d in range(len(x)):
                if d == r or np.isnan(x[d, ti]):
                    continue
                if block is not None and frame[block].iloc[d] != frame[block].iloc[r]:
                    continue
                both = ~np.isnan(x[r]) & ~np.isnan(x[d])
                m = both.sum()
                if m == 0:
                    continue
                dist = math.sqrt(p / m * float(np.sum((x[r, both] - x[d, both]) ** 2)))
                cands.append((dist, keys[d], x[d, ti]))
            cands.sort(key=lambda c: (c[0], c[1]))
            if cands:
                out.loc[out.index[r], t] = np.mean([c[2] for c in cands[:k]])
            else:
                pool = frame[frame[block] == frame[block].iloc[r]] if block is not None else frame
                val = pool[t].mean()
                out.loc[out.index[r], t] = val if not np.isnan(val) else frame[t].mean()
    return out


@pytest.fixture(scope="module")
def gappy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        pid = f"P{i % 4}"
        day = dt.date(2031, 3, 1) + dt.timedelta(days=i // 4)
        a, b, c = rng.normal(size=3)
        big = float(rng.integers(0, 50))
        vals = [a, b, c + a, big]
        for j in range(3):
            if rng.random() < 0.25:
                vals[j] = None
        if i == 7:
            vals[:3] = [None, None, None]
        rows.append((pid, day, *[None if v is None else float(v) for v in vals]))
    return spark.createDataFrame(rows, "id string, date date, a double, b double, c double, d double")


@pytest.mark.parametrize("block", [None, "id"])
def test_knn_matches_brute_force(spark, gappy, block):
    cols, targets = ["a", "b", "c", "d"], ["a", "b", "c"]
    got = impute_knn(gappy, cols, targets, ["id", "date"], k=5, block=block, rows_per_range=8).toPandas()
    want = brute_knn(gappy.toPandas(), cols, targets, 5, block)
    got = got.sort_values(["id", "date"]).reset_index(drop=True)
    want = want.sort_values(["id", "date"]).reset_index(drop=True)
    for t in targets:
        np.testing.assert_allclose(got[t].to_numpy(float), want[t].to_numpy(float), rtol=1e-9, atol=1e-9)


def test_bayesian_ridge_recovers_line():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 1))
    y = 2.0 * x[:, 0] + 1.0 + rng.normal(scale=1e-3, size=200)
    xc, yc = x - x.mean(0), y - y.mean()
    coef, intercept = bayesian_ridge_from_moments(200, x.mean(0), y.mean(), xc.T @ xc, xc.T @ yc, float(yc @ yc))
    assert abs(coef[0] - 2.0) < 1e-2 and abs(intercept - 1.0) < 1e-2


def test_iterative_fills_on_the_line_and_keeps_observed(spark):
    rows = [(f"k{i}", dt.date(2031, 1, 1), float(i), None if i in (3, 11) else 2.0 * i + 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "id string, date date, x double, y double")
    out = {r["id"]: r for r in impute_iterative(df, ["x", "y"], ["id", "date"]).collect()}
    assert abs(out["k3"]["y"] - 7.0) < 0.05 and abs(out["k11"]["y"] - 23.0) < 0.05
    assert all(out[f"k{i}"]["y"] == 2.0 * i + 1.0 for i in range(20) if i not in (3, 11))


def test_mutual_information_of_gaussian_pair(spark):
    rng = np.random.default_rng(5)
    n, r = 1500, 0.8
    x = rng.normal(size=n)
    y = r * x + math.sqrt(1 - r * r) * rng.normal(size=n)
    noise = rng.normal(size=n)
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(n), "x": x, "z": noise, "y": y}))
    got = {row["feature"]: row["score"] for row in mutual_information(df, ["x", "z"], "y", ["k"], rows_per_range=200).collect()}
    assert abs(got["x"] - (-0.5 * math.log(1 - r * r))) < 0.06
    assert got["z"] < 0.05


def python_parse(line: str):
    """Independent parse of one export line with the csv module, following the file format."""
    text = line[1:] if line.startswith("﻿") else line
    text = text.rstrip("\r")
    if text.strip() == "":
        return "skip"
    fields = next(csv.reader(io.StringIO(text), skipinitialspace=False))
    fields = [f.strip(" \t\n\r\f\v") for f in fields]
    if len(fields) > 1 and fields[1] == "id":
        return "skip"
    if len(fields) != 5:
        return None
    row_no, pid, time, variable, value = fields
    try:
        int(row_no)
    except ValueError:
        return None
    if not pid or not variable:
        return None
    try:
        ts = dt.datetime.fromisoformat(time.replace("T", " ")) if len(time) >= 19 else None
    except ValueError:
        ts = None
    if ts is None or time[10] not in " T":
        return None
    if value in ("", "NA", "NaN"):
        num = None
    else:
        try:
            num = float(value)
        except ValueError:
            return None
        if value.lower() in ("inf", "-inf", "infinity", "nan") or "_" in value:
            return None
    return (int(row_no), pid, ts, variable, num)


def test_export_parser_matches_python_csv(spark):
    # Made-up export lines for the test, clean and broken.
    lines = [
        '﻿"","id","time","variable","value"',
        '"1","P01.0001","2031-03-01 10:00:00.123","mood",7',
        '"2","P01.0001","2031-03-01T10:00:00","screen", 12.5 \r',
        '"3","P01.0001","2031-03-01 10:00:00","screen",NA',
        '"4","P01.0001","2031-03-01 10:00:00","screen",3.059e+01',
        '"5","","2031-03-01 10:00:00","screen",1',
        '"6","P01.0001","2031-02-30 10:00:00","screen",1',
        '"7","P01.0001","2031-03-01 25:00:00","screen",1',
        '"8","P01.0001","2031-03-01 10:00:00","screen",12,5',
        '"9","P01.0001","2031-03-01 10:00:00","screen"',
        '',
        'x9#kq!!corrupt',
        '"10","P01.0001","","screen",1',
        '"11","P01.0001","2031-03-01 10:00:00","screen",abc',
        '"x","P01.0001","2031-03-01 10:00:00","screen",1',
        '"13","P01.0001","2031-03-01 10:00:00","app ""quoted""",NaN',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    valid, bad = split_valid(parse_lines(distinct_lines(df)))
    got = {r["line_no"]: (r["row_no"], r["id"], r["time"], r["variable"], r["value"]) for r in valid.collect()}
    expected = {i + 1: python_parse(s) for i, s in enumerate(lines)}
    want = {k: v for k, v in expected.items() if v not in (None, "skip")}
    assert got == want
    assert {r["line_no"] for r in bad.collect()} == {k for k, v in expected.items() if v is None}


def test_export_copies_count_once(spark):
    rows = [("f.csv", 2, '"1","P","2031-03-01 10:00:00","mood",7')] * 2
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    valid, _ = split_valid(parse_lines(distinct_lines(df)))
    assert valid.count() == 1
    assert valid.select(F.col("time")).first()[0] == dt.datetime(2031, 3, 1, 10, 0)


@pytest.fixture(scope="module")
def noisy_classes(spark):
    from pyspark.ml.feature import VectorAssembler

    rng = np.random.default_rng(11)
    n = 160
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = ((x1 + 0.5 * x2 + rng.normal(scale=0.5, size=n)) > 0).astype(float) + (x1 > 1).astype(float)
    rows = spark.createDataFrame(pd.DataFrame({"x1": x1, "x2": x2, "y": y, "fold": np.arange(n) % 2})).coalesce(1)
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(rows)


def test_baseline_fit_has_no_more_partitions_than_cores(spark, small_dir, tmp_path):
    seen = []

    class Watched(LogisticRegression):
        def _fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    many = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in many}
    for name, value in many.items():
        spark.conf.set(name, value)
    try:
        estimator = Watched(labelCol="y", featuresCol="features", maxIter=2)
        scored = experiments._classify_baseline(spark, small_dir, estimator, 1, str(tmp_path / "out"), "baseline")
        assert scored.count() == 2 and seen[0] <= spark.sparkContext.defaultParallelism < 12
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
