"""Model experiments: forests and logistic regression on daily tables, the recurrent network on sequences.

Forests and logistic regression are ``pyspark.ml`` estimators, but for the deep forests of the random
search (``operators.forest``); the recurrent network is ``operators.recurrent``. Every split is the exact-size, seeded hash holdout, and every
estimator takes a seed, so a rerun gives the same numbers.
"""

from __future__ import annotations

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.operators import metrics as m
from daypanel.operators.forest import held_out_answers
from daypanel.operators.models import ForestClassifier as RandomForestClassifier
from daypanel.operators.models import ForestRegressor as RandomForestRegressor
from daypanel.operators.models import fold_column, holdout_split
from daypanel.operators.recurrent import LSTMConfig, fit_lstm
from daypanel.operators.search import cross_validate
from daypanel.plans import mood, panel, training
from daypanel.presets import TRAINING_FEATURES
from daypanel.session import run_folder, table_folder
from daypanel.sources import sinks

KEYS = ["id", "date"]


def _stored(days: DataFrame, path: str) -> DataFrame:
    """``days`` written once and read back, so that the jobs that follow do not compute them again.

    Rows lie in key order, since a forest's samples depend on the order of its rows.
    """
    sinks.write_table(days.repartition(*KEYS).sortWithinPartitions(*KEYS), path)
    return days.sparkSession.read.parquet(path)


TABULAR_FEATURES = [f"last_5day_{c}" for c in ["average_mood", *TRAINING_FEATURES]]


# ---------------------------------------------------------------- baseline on the discovered pivot

def labelled_pivot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Today's discovered daily values as columns, with tomorrow's half-point mood label."""
    long = panel.daily_pivot_discovered(spark, data_dir)
    variables = [r[0] for r in long.select("variable").distinct().orderBy("variable").collect()]
    names = [f"f{i}" for i in range(len(variables))]
    # Variable names can differ only in case, so the day's values go through a map keyed by
    # the exact name rather than through pivoted (case-insensitive) column names.
    per_day = long.groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias("_m"))
    wide = per_day.select(*KEYS, *[F.coalesce(F.try_element_at("_m", F.lit(v)), F.lit(0.0)).alias(n)
                                   for v, n in zip(variables, names)])
    labels = mood.next_day_mood_labels(spark, data_dir).select(*KEYS, "label")
    return wide.join(labels, KEYS), names


def _classify_baseline(spark: SparkSession, data_dir: str, estimator, seed: int, out_dir: str | None, job: str):
    data, names = labelled_pivot(spark, data_dir)
    # Every step of the fit reads all partitions, and each one reports to Spark's driver: one for each core is enough.
    split = holdout_split(data, KEYS, 0.2, seed).coalesce(_parallelism(spark)).persist()
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = Pipeline(stages=[indexer, assembler, estimator]).fit(split.filter(F.col("split") == "train"))
    scored = model.transform(split)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    scored = to_label.transform(scored)
    out = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
    )
    folder = out_dir or run_folder(spark, job)
    half = scored.select("split", (F.col("label").cast("double") * 2).alias("label"),
                         (F.col("predicted_label").cast("double") * 2).alias("prediction"))
    sinks.write_table(m.confusion_counts(half, ["split"]).withColumn("actual", F.col("actual") / 2.0)
                      .withColumn("predicted", F.col("predicted") / 2.0), f"{folder}/confusion_matrix")
    result = out.collect()
    split.unpersist()
    return spark.createDataFrame(result, "split string, n_rows bigint, accuracy double")


def baseline_experiment(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Depth-8 forest predicting tomorrow's half-point mood from today's pivot; accuracy per split."""
    rf = RandomForestClassifier(labelCol="y", featuresCol="features", maxDepth=8, numTrees=100, seed=seed)
    return _classify_baseline(spark, data_dir, rf, seed, out_dir, "baseline_experiment")


def logistic_baseline(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The baseline experiment with multinomial logistic regression (standardised features)."""
    lr = LogisticRegression(labelCol="y", featuresCol="features", family="multinomial", maxIter=200, regParam=0.01)
    return _classify_baseline(spark, data_dir, lr, seed, out_dir, "logistic_baseline")


def _parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def forest_random_search(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5,
                         out_dir: str | None = None) -> DataFrame:
    """Five seeded draws of forest size and depth, scored by 5-fold accuracy on the baseline train split.

    The best draw is refitted on the whole train split and its test accuracy written
    beside the search (``best_on_test``).
    """
    folder = out_dir or run_folder(spark, "forest_random_search")
    data, names = labelled_pivot(spark, data_dir)
    split = holdout_split(_stored(data, f"{folder}/labelled_pivot"), KEYS, 0.2, seed)
    prep = Pipeline(stages=[StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
                            VectorAssembler(inputCols=names, outputCol="features")]).fit(split.filter(F.col("split") == "train"))
    prepared = fold_column(prep.transform(split), KEYS, folds, seed).select(*KEYS, "y", "features", "split", "fold")
    prepared = _stored(prepared, f"{folder}/prepared")
    train = prepared.filter(F.col("split") == "train")
    rng = random.Random(seed)
    draws = [(rng.randint(50, 499), min(30, rng.randint(20, 99))) for _ in range(5)]
    answers = held_out_answers(train, "y", KEYS, range(folds), draws, seed, f"{folder}/votes")
    by_fold = m.accuracy(answers, ["fold", "n_trees", "max_depth"])
    scores = {(r["n_trees"], r["max_depth"]): r["score"]
              for r in by_fold.groupBy("n_trees", "max_depth").agg(F.avg("accuracy").alias("score")).collect()}
    rows = [(i, n, d, scores[n, d]) for i, (n, d) in enumerate(draws, 1)]
    df = spark.createDataFrame(rows, "draw int, n_trees int, max_depth int, mean_cv_accuracy double")
    marked = m.best_per_group(df.withColumn("_g", F.lit(0)), ["_g"], "mean_cv_accuracy", ["draw"]).drop("_g")
    best = marked.filter("is_best").first()
    # The refitted forest learns from all folds and is asked about the test rows, held out as one more fold.
    refit = prepared.withColumn("fold", F.when(F.col("split") == "test", folds).otherwise(F.col("fold")))
    answers = held_out_answers(refit, "y", KEYS, [folds], [(best["n_trees"], best["max_depth"])], seed, f"{folder}/test_votes")
    acc = m.accuracy(answers, []).first()["accuracy"]
    sinks.write_table(spark.createDataFrame([(best["draw"], acc)], "draw int, test_accuracy double"), f"{folder}/best_on_test")
    return marked


# ---------------------------------------------------------------- forests on the tabular set

def _tabular_split(spark: SparkSession, data_dir: str, seed: int, folder: str) -> DataFrame:
    days = _stored(training.scaled_tabular_set(spark, data_dir), f"{folder}/tabular_scaled")
    return holdout_split(days, KEYS, 0.25, seed)


def tuned_regressor(seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(labelCol="average_mood", numTrees=250, maxDepth=2, featureSubsetStrategy="all", seed=seed)


def _tuned_classifier(seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="y", numTrees=500, maxDepth=6, impurity="entropy",
                                  featureSubsetStrategy="sqrt", seed=seed)


def forest_feature_importances(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Impurity importances of the two tuned forests on the train split, rank 1 being the highest."""
    days = _tabular_split(spark, data_dir, seed, run_folder(spark, "forest_feature_importances"))
    split = VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform(days)
    train = split.filter(F.col("split") == "train").persist()
    classes = train.filter(F.col("mood_class").isNotNull()).withColumn("y", F.col("mood_class") - 1)
    rows = []
    for task, forest, data in (("regression", tuned_regressor(seed), train), ("classification", _tuned_classifier(seed), classes)):
        ranked = _ranked_importances(forest.fit(data))
        rows += [(task, feature, importance, rank) for rank, (feature, importance) in enumerate(ranked, 1)]
    train.unpersist()
    return spark.createDataFrame(rows, "task string, feature string, importance double, rank int")


def forest_experiment(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Tuned and default forests for mood regression and class prediction; holdout metrics."""
    folder = out_dir or run_folder(spark, "forest_experiment")
    split = _tabular_split(spark, data_dir, seed, folder)
    split = VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform(split).persist()
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    results = []
    reg_models = {
        "tuned": tuned_regressor(seed),
        "default": RandomForestRegressor(labelCol="average_mood", seed=seed),
    }
    for name, est in reg_models.items():
        model = est.fit(train)
        pred = model.transform(test)
        sinks.write_table(pred.select(*KEYS, F.col("average_mood").alias("actual"), F.col("prediction").alias("predicted")),
                          f"{folder}/predictions/regression_{name}")
        r = m.regression_summary(pred, "average_mood", "prediction").first()
        results.append(("regression", name, r["n"], r["mse"], r["mae"], r["r2"], r["mape"], None, None))
        if name == "tuned":
            _write_importances(spark, model, f"{folder}/importances/regression_tuned")
    cls_train = train.filter(F.col("mood_class").isNotNull()).withColumn("y", F.col("mood_class") - 1)
    cls_test = test.filter(F.col("mood_class").isNotNull()).withColumn("y", F.col("mood_class") - 1)
    cls_models = {
        "tuned": _tuned_classifier(seed),
        "default": RandomForestClassifier(labelCol="y", seed=seed),
    }
    for name, est in cls_models.items():
        model = est.fit(cls_train)
        pred = model.transform(cls_test).withColumn("prediction", F.col("prediction") + 1).withColumn("y", F.col("y") + 1)
        sinks.write_table(pred.select(*KEYS, F.col("y").alias("actual"), F.col("prediction").alias("predicted")),
                          f"{folder}/predictions/classification_{name}")
        acc = m.accuracy(pred, [], "y", "prediction").first()
        rep = m.classification_report(m.confusion_counts(pred.withColumn("_g", F.lit(0)), ["_g"], "y", "prediction"), ["_g"])
        macro = rep.filter(F.col("row_name") == "macro avg").first()["f1"]
        results.append(("classification", name, acc["n"], None, None, None, None, acc["accuracy"], macro))
        if name == "tuned":
            _write_importances(spark, model, f"{folder}/importances/classification_tuned")
    split.unpersist()
    return spark.createDataFrame(
        results,
        "task string, model string, n_test bigint, mse double, mae double, r2 double, mape double, accuracy double, macro_f1 double",
    )


def _ranked_importances(model) -> list[tuple[str, float]]:
    return sorted(zip(TABULAR_FEATURES, model.featureImportances.toArray().tolist()), key=lambda t: (-t[1], t[0]))


def _write_importances(spark: SparkSession, model, path: str) -> None:
    sinks.write_table(spark.createDataFrame(_ranked_importances(model), "feature string, importance double"), path)


def forest_grid_search(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5,
                       out_dir: str | None = None) -> DataFrame:
    """Five-fold grid search of forest settings on the tabular train split, for both tasks.

    Regression: trees 100-300 by depth 1-5, scored by R². Classification: trees 200, 300,
    500 by features per split by depth 4-8 by impurity, scored by accuracy. The best
    setting of each task is refitted on the whole train split and scored on test
    (``best_on_test``).
    """
    folder = out_dir or run_folder(spark, "forest_grid_search")
    split = fold_column(_tabular_split(spark, data_dir, seed, folder), KEYS, folds, seed)
    split = VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform(split)
    split = _stored(split.select(*KEYS, "features", "average_mood", (F.col("mood_class") - 1).cast("double").alias("y"),
                                 "split", "fold"), f"{folder}/prepared")

    def regressor(n_trees: int, max_depth: int) -> RandomForestRegressor:
        return RandomForestRegressor(labelCol="average_mood", numTrees=n_trees, maxDepth=max_depth, seed=seed)

    def classifier(n_trees: int, max_depth: int, max_features: str, criterion: str) -> RandomForestClassifier:
        return RandomForestClassifier(labelCol="y", numTrees=n_trees, maxDepth=max_depth, impurity=criterion,
                                      featureSubsetStrategy=max_features, seed=seed)

    searches = {
        "regression": (split, "average_mood", regressor, [()], (100, 150, 200, 250, 300), range(1, 6)),
        "classification": (split.filter(F.col("y").isNotNull()), "y", classifier,
                           list(itertools.product(("sqrt", "log2", "all"), ("gini", "entropy"))), (200, 300, 500), range(4, 9)),
    }
    rows = []
    for task, (data, label, forest, kinds, counts, depths) in searches.items():
        largest = {kind: forest(max(counts), max(depths), *kind) for kind in kinds}
        scores = cross_validate(largest, data.filter(F.col("split") == "train"), label, list(itertools.product(counts, depths)),
                                task == "classification", f"{folder}/forests/{task}", _parallelism(spark))
        rows += [(task, n, d, *(kind or (None, None)), score) for (kind, n, d), score in scores.items()]
    df = spark.createDataFrame(rows, "task string, n_trees int, max_depth int, max_features string, criterion string, mean_cv_score double")
    marked = m.best_per_group(df, ["task"], "mean_cv_score", ["n_trees", "max_depth", "max_features", "criterion"])
    refit = []
    for b in marked.filter("is_best").collect():
        data, label, forest, *_ = searches[b["task"]]
        kind = [b["max_features"], b["criterion"]] if b["criterion"] else []
        model = forest(b["n_trees"], b["max_depth"], *kind).fit(data.filter(F.col("split") == "train"))
        answers = model.transform(data.filter(F.col("split") == "test"))
        if b["task"] == "regression":
            refit.append((b["task"], "r2", m.regression_summary(answers, label).first()["r2"]))
        else:
            refit.append((b["task"], "accuracy", m.accuracy(answers, [], label).first()["accuracy"]))
    sinks.write_table(spark.createDataFrame(refit, "task string, metric string, test_score double"), f"{folder}/best_on_test")
    return marked


# ---------------------------------------------------------------- recurrent network on sequences

FITS_AT_ONCE = 3


def _sequence_split(spark: SparkSession, data_dir: str, seed: int, folder: str, labelled: bool = False) -> DataFrame:
    seqs = _stored(training.mood_sequences(spark, data_dir), f"{folder}/sequences").withColumn("_k", F.xxhash64("id", "date"))
    if labelled:
        seqs = seqs.filter(F.col("label_class").isNotNull())
    return holdout_split(seqs, KEYS, 0.25, seed)


def _score_sequences(model, test: DataFrame, label: str, task: str) -> DataFrame:
    scored = model.transform(test, ["id", "date", "_k"]).join(test.select("_k", label), "_k")
    if task == "classification":
        return scored.select("id", "date", (F.col(label) + 1).cast("double").alias("label"),
                             (F.col("prediction") + 1).alias("prediction"), "probabilities")
    return scored.select("id", "date", F.col(label).cast("double").alias("label"), "prediction")


def _class_metrics(scored: DataFrame) -> dict:
    g = scored.withColumn("_g", F.lit(0))
    acc = m.accuracy(g, ["_g"]).first()
    rep = m.classification_report(m.confusion_counts(g, ["_g"]), ["_g"])
    macro = rep.filter(F.col("row_name") == "macro avg").first()["f1"]
    loss = m.mean_loss(g.withColumn("task", F.lit("classification")), ["_g"]).first()["loss"]
    return {"n": acc["n"], "accuracy": acc["accuracy"], "macro_f1": macro, "loss": loss}


def stacked_network(task: str, output_size: int, epochs: int, seed: int) -> LSTMConfig:
    return LSTMConfig(input_size=len(TRAINING_FEATURES), hidden_size=25, num_layers=2, output_size=output_size, task=task,
                      learning_rate=0.0005, epochs=epochs, seed=seed)


def sequence_experiment(spark: SparkSession, data_dir: str, seed: int = 42, epochs: int = 100,
                        out_dir: str | None = None) -> DataFrame:
    """The stacked LSTM (2 x 25 units) for mood class and mood on five-day sequences; holdout metrics."""
    folder = out_dir or run_folder(spark, "sequence_experiment")
    log = f"{out_dir}/run_log" if out_dir else table_folder(spark, "run_metrics", data_dir)
    split = _sequence_split(spark, data_dir, seed, folder).persist()
    results, log_rows = [], []
    tasks = (("classification", "label_class", 5), ("regression", "label_mood", 1))

    def fitted(task: str, label: str, out_size: int):
        train = split.filter(F.col(label).isNotNull() & (F.col("split") == "train"))
        return fit_lstm(train, label, stacked_network(task, out_size, epochs, seed))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = list(pool.map(fitted, *zip(*tasks)))
    for (task, label, _), model in zip(tasks, models):
        test = split.filter(F.col(label).isNotNull() & (F.col("split") == "test"))
        scored = _score_sequences(model, test, label, task).persist()
        sinks.write_table(scored.select("id", "date", F.col("label").alias("actual"), F.col("prediction").alias("predicted")),
                          f"{folder}/predictions/{task}")
        params = json.dumps({"hidden_size": 25, "num_layers": 2, "learning_rate": 0.0005, "epochs": epochs, "seed": seed})
        if task == "classification":
            cm = _class_metrics(scored)
            results.append((task, cm["n"], cm["loss"], cm["accuracy"], cm["macro_f1"], None, None, None, None))
            metrics = {"accuracy": cm["accuracy"], "macro_f1": cm["macro_f1"], "loss": cm["loss"]}
        else:
            r = m.regression_summary(scored, tolerance=0.1, tolerance_column="within_0_1").first()
            results.append((task, r["n"], r["mse"], None, None, r["mse"], r["mae"], r["r2"], r["within_0_1"]))
            metrics = {"mse": r["mse"], "mae": r["mae"], "r2": r["r2"], "within_0_1": r["within_0_1"], "loss": r["mse"]}
        scored.unpersist()
        run_id = f"lstm-{task}-{seed}"
        log_rows += [{"split": "test", "model": "lstm", "task": task, "params": params, "metric": k, "value": v}
                     for k, v in metrics.items()]
        log_rows += [{"split": "train", "model": "lstm", "task": task, "params": params,
                      "metric": f"train_loss_epoch_{e}", "value": v} for e, v in model.losses if e % 10 == 0]
        sinks.append_run_metrics(spark, log, run_id, [r for r in log_rows if r["task"] == task])
    split.unpersist()
    return spark.createDataFrame(
        results,
        "task string, n_test bigint, test_loss double, accuracy double, macro_f1 double, mse double, mae double, r2 double, within_0_1 double",
    )


def lstm_sweep(spark: SparkSession, data_dir: str, seed: int = 42, epochs: int = 80, out_dir: str | None = None) -> DataFrame:
    """Recurrent classifier for each hidden size (5, 15, 25) and depth (1, 2, 4) on one holdout."""
    folder = out_dir or run_folder(spark, "lstm_sweep")
    log = f"{out_dir}/run_log" if out_dir else table_folder(spark, "run_metrics", data_dir)
    data = _sequence_split(spark, data_dir, seed, folder, labelled=True).persist()
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    settings = list(itertools.product((5, 15, 25), (1, 2, 4)))

    def scores(setting: tuple[int, int]) -> dict:
        cfg = LSTMConfig(input_size=len(TRAINING_FEATURES), hidden_size=setting[0], num_layers=setting[1], output_size=5,
                         learning_rate=0.001, epochs=epochs, seed=seed)
        scored = _score_sequences(fit_lstm(train, "label_class", cfg), test, "label_class", "classification").persist()
        found = _class_metrics(scored)
        scored.unpersist()
        return found

    rows = []
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        for (hidden, layers), cm in zip(settings, pool.map(scores, settings)):
            rows.append((hidden, layers, 0.001, epochs, cm["n"], cm["loss"], cm["accuracy"]))
            params = json.dumps({"hidden_size": hidden, "num_layers": layers, "learning_rate": 0.001, "epochs": epochs})
            sinks.append_run_metrics(spark, log, f"lstm-sweep-{hidden}-{layers}-{seed}", [
                {"split": "test", "model": "lstm", "task": "classification", "params": params, "metric": k, "value": cm[k]}
                for k in ("accuracy", "loss")
            ])
    data.unpersist()
    return spark.createDataFrame(rows, "hidden_size int, num_layers int, learning_rate double, epochs int, n_test bigint, test_loss double, accuracy double")


def sequence_scoring(spark: SparkSession, data_dir: str, seed: int = 42, epochs: int = 20) -> DataFrame:
    """Train the classifier on the sequences' train split and score every sequence, dropout off."""
    split = _sequence_split(spark, data_dir, seed, run_folder(spark, "sequence_scoring"))
    data = split.filter(F.col("label_class").isNotNull())
    cfg = LSTMConfig(input_size=len(TRAINING_FEATURES), hidden_size=25, num_layers=2, output_size=5,
                     learning_rate=0.001, epochs=epochs, seed=seed)
    model = fit_lstm(data.filter(F.col("split") == "train"), "label_class", cfg)
    scored = model.transform(split, ["id", "date", "_k"])
    return scored.join(split.select("_k", "split"), "_k").select(
        "id", "date", "split", (F.col("prediction") + 1).cast("int").alias("predicted_class"), "probabilities"
    )
