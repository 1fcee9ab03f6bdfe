from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from daypanel.plans import experiments

SIZES = [(2, 12), (4, 12), (4, 4)]


@pytest.fixture(scope="module")
def days(spark):
    rng = np.random.default_rng(4)
    n = 400
    x = rng.normal(size=(n, 4)).round(1)
    x[:, 3] *= rng.random(n) < 0.3
    y = np.clip(np.rint(x[:, 0] + x[:, 3] + rng.normal(scale=0.7, size=n)) + 2, 0, 4)
    table = pd.DataFrame(x, columns=list("abcd")).assign(y=y, day=np.arange(n), fold=np.arange(n) % 3)
    return VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(spark.createDataFrame(table))


def _counted(answers) -> dict:
    return {tuple(r)[:-1]: r["count"] for r in answers.groupBy(*answers.columns).count().collect()}


def _gini_sum(classes: np.ndarray, drawn: np.ndarray) -> float:
    counts = np.bincount(classes, drawn)
    return counts.sum() - (counts**2).sum() / max(counts.sum(), 1)


def test_random_search_scores_each_draw_and_refits_the_best(spark, small_dir, tmp_path):
    rows = experiments.forest_random_search(spark, small_dir, folds=2, out_dir=str(tmp_path / "out")).collect()
    assert sorted(r["draw"] for r in rows) == [1, 2, 3, 4, 5]
    best = max(r["mean_cv_accuracy"] for r in rows)
    assert [r["mean_cv_accuracy"] for r in rows if r["is_best"]] == [best]
    refit = spark.read.parquet(str(tmp_path / "out/best_on_test")).first()
    assert refit["draw"] == next(r["draw"] for r in rows if r["is_best"]) and 0 <= refit["test_accuracy"] <= 1
