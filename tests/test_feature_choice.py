"""The jobs that compare imputations and choose features, against pandas on the same tables."""

from __future__ import annotations

import math

from daypanel.plans import training
from daypanel.presets import IMPUTED_COLUMNS, TARGET_COLUMN


def test_comparison_correlates_every_fill_with_mood(spark, small_dir, tmp_path):
    found = training.imputation_comparison(spark, small_dir, str(tmp_path)).toPandas().set_index(["method", "column"])
    days = training.long_run_panel(spark, small_dir)[0].toPandas()
    keys = training.KEYS
    filled = training.impute_knn(spark, small_dir).toPandas().merge(days[[*keys, TARGET_COLUMN]], on=keys)
    for method, frame in (("observed", days), ("knn", filled)):
        for c in IMPUTED_COLUMNS:
            both = frame[[c, TARGET_COLUMN]].dropna()
            assert found.loc[(method, c), "n_pairs"] == len(both)
            assert math.isclose(found.loc[(method, c), "rho"], both.corr("spearman").iloc[0, 1], abs_tol=1e-9)
    assert len(found) == 9 and (found.loc["iterative", "n_pairs"] == len(days)).all()


def test_best_features_come_first(spark, small_dir):
    found = training.select_k_best_features(spark, small_dir, k=4).toPandas().sort_values("rank")
    every = training.mutual_information(spark, small_dir).toPandas().sort_values(["score", "feature"], ascending=[False, True])
    assert found["rank"].tolist() == [1, 2, 3, 4]
    assert found["feature"].tolist() == every["feature"].head(4).tolist()
