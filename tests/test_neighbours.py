"""The range search against comparing everything, and how much it leaves out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daypanel.operators.impute import shared_distance
from daypanel.operators.information import larger_difference, mutual_information, points_within
from daypanel.operators.neighbours import nearest_neighbours, range_at, range_cuts, ranges_in_reach, smallest


@pytest.fixture(scope="module")
def cloud(spark):
    """Points on a long, thin cloud, a fifth of them at one place."""
    rng = np.random.default_rng(7)
    at = np.round(rng.normal(size=(900, 2)) * [1000, 3], 2)
    at[::5] = at[0]
    rows = [("g", k, float(x), float(x), float(y), float(k % 11)) for k, (x, y) in enumerate(at)]
    return at, spark.createDataFrame(rows, "group string, row long, position double, x double, y double, value double").checkpoint()


def test_neighbours_equal_brute_force(cloud):
    at, points = cloud
    got = nearest_neighbours(points, points.drop("value"), ["x", "y"], shared_distance, 4, rows_per_range=60).collect()
    far = shared_distance(at, at)
    np.fill_diagonal(far, np.inf)
    want = {(k, int(n)) for k, order in enumerate(np.argsort(far, axis=1, kind="stable")[:, :4]) for n in order}
    assert {(r.row, r.neighbour) for r in got} == want and all(r.value == r.neighbour % 11 for r in got)


def test_most_ranges_are_never_searched(cloud):
    _, points = cloud
    cuts = range_cuts(points, 30)
    held = points.withColumn("range", range_at(cuts, F.col("position")))
    found = nearest_neighbours(points, points.drop("value"), ["x", "y"], shared_distance, 4, rows_per_range=30)
    visits = ranges_in_reach(held, found, cuts, 4).count()
    assert len(cuts["g"]) > 15 and visits < 0.15 * held.count() * len(cuts["g"])


def test_too_few_points_give_fewer_neighbours(cloud):
    _, points = cloud
    few = points.where("row < 3")
    assert nearest_neighbours(few, few.drop("value"), ["x", "y"], shared_distance, 5).count() == 6
    assert nearest_neighbours(few.limit(0), few.drop("value"), ["x", "y"], shared_distance, 5).isEmpty()


def test_second_axis_tells_equal_positions_apart(spark):
    rng = np.random.default_rng(3)
    at = rng.normal(size=(1200, 2))
    at[:900, 0] = 0.0
    rows = [("g", k, float(x), float(x), float(y), 0.0) for k, (x, y) in enumerate(at)]
    points = spark.createDataFrame(rows, "group string, row long, position double, x double, y double, value double").checkpoint()
    compared = spark.sparkContext.accumulator(0)

    def counted(a, b):
        compared.add(len(a) * len(b))
        return larger_difference(a, b)

    got = nearest_neighbours(points, points.drop("value"), ["x", "y"], counted, 3, rows_per_range=30, across="y").collect()
    far = larger_difference(at, at)
    np.fill_diagonal(far, np.inf)
    want = {(k, int(n)) for k, order in enumerate(np.argsort(far, axis=1, kind="stable")[:, :3]) for n in order}
    assert {(r.row, r.neighbour) for r in got} == want and compared.value < 0.35 * len(at) ** 2


def test_points_within_counts_strictly(spark):
    rows = [("f", k, float(v), 2.0) for k, v in enumerate([0, 1, 2, 2, 3, 4, 9])]
    got = points_within(spark.createDataFrame(rows, "group string, row long, x double, eps double"), "x").collect()
    assert {r.row: r.n_x for r in got} == {0: 1, 1: 3, 2: 3, 3: 3, 4: 3, 5: 1, 6: 0}


def test_information_is_the_same_for_any_range_size(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=500)
    rows = [(k, float(a), float(a * a + b), float(k % 3)) for k, (a, b) in enumerate(zip(x, rng.normal(size=500) / 4))]
    frame = spark.createDataFrame(rows, "k long, x double, y double, z double")
    whole, cut = (
        {r.feature: r.score for r in mutual_information(frame, ["x", "z"], "y", ["k"], rows_per_range=n).collect()}
        for n in (10_000, 25)
    )
    assert whole.keys() == cut.keys() and all(abs(whole[f] - cut[f]) < 1e-12 for f in whole)
    a, b = np.array([[0.0, 1.0]]), np.array([[2.0, 0.5], [0.0, -3.0]])
    assert larger_difference(a, b).tolist() == [[2.0, 4.0]]


def test_smallest_values_are_found_without_sorting_whole_rows(monkeypatch):
    rng = np.random.default_rng(4)
    far = rng.integers(0, 9, size=(50, 40)).astype(float)
    far[far == 8] = np.inf
    far[0], far[1, 2:] = np.inf, np.inf
    order = np.argsort(far, axis=1, kind="stable")[:, :3]
    want = np.zeros(far.shape, bool)
    np.put_along_axis(want, order, True, axis=1)
    monkeypatch.setattr(np, "argsort", None)
    assert (smallest(far, 3) == want & np.isfinite(far)).all()
    assert (smallest(far[:, :2], 3) == np.isfinite(far[:, :2])).all()
