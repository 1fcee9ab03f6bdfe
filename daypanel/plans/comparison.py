"""Comparison of the mood models on participants that none of them has seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges
from daypanel.operators.features import fit_minmax
from daypanel.operators.impute import fit_iterative, missing_patterns
from daypanel.operators.models import entity_folds
from daypanel.operators.panel import combine_features
from daypanel.operators.recurrent import fit_lstm
from daypanel.plans import training
from daypanel.plans.experiments import TABULAR_FEATURES, stacked_network, tuned_regressor
from daypanel.presets import COMPOSITES, DROPPED_TOTALS, MOOD_CLASS_EDGES, TARGET_COLUMN, TRAINING_FEATURES
from daypanel.session import run_folder
from daypanel.sources import sinks

FOLDS_AT_ONCE = 3
PREDICTIONS = "id string, date date, model string, actual double, predicted double, fold int"


def prepared_for(fold: int, days: DataFrame, matrix: list[str], patterns: set[bytes]) -> DataFrame:
    """All run days as models of ``fold`` may see them: gaps filled by what the other folds teach, with composites."""
    fill = fit_iterative(days.where(F.col("fold") != fold), matrix, patterns=patterns)
    filled = combine_features(fill(days), COMPOSITES, DROPPED_TOTALS)
    return filled.withColumn("mood_class", bin_by_edges(TARGET_COLUMN, MOOD_CLASS_EDGES))


def compare_mood_models(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5, epochs: int = 100,
                        out_dir: str | None = None) -> DataFrame:
    """Errors, in mood points, of forest, recurrent network, trailing mean and training mean over the same days.

    Participants are dealt into folds, and each fold is predicted by models fitted on the others,
    imputation and scaling included. Every prediction is written to ``predictions``, a folder per fold.
    """
    folder = out_dir or run_folder(spark, "compare_mood_models")
    days, matrix = training.long_run_panel(spark, data_dir)
    sinks.write_table(days, f"{folder}/run_days")
    days = spark.read.parquet(f"{folder}/run_days")
    sinks.write_table(days.join(entity_folds(days, "id", folds, seed), "id"), f"{folder}/dealt_days")
    days = spark.read.parquet(f"{folder}/dealt_days")
    dealt = days.select("id", "fold").distinct()
    patterns = missing_patterns(days, matrix)
    held = {r["fold"] for r in days.select("fold").distinct().collect()}

    def predict(fold: int) -> None:
        sinks.write_table(prepared_for(fold, days, matrix, patterns).repartition("id").sortWithinPartitions("id", "date"),
                          f"{folder}/prepared/for={fold}")
        ready = spark.read.parquet(f"{folder}/prepared/for={fold}")
        others = F.col("fold") != fold

        rows = training.trailing_rows(ready).join(dealt, "id").repartition("id").sortWithinPartitions("id", "date")
        rows = VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform(rows).persist()
        mean = rows.where(others).agg(F.avg(TARGET_COLUMN)).first()[0]
        forest = tuned_regressor(seed).fit(rows.where(others)).transform(rows.where(~others))

        scaler = fit_minmax(ready.where(others), [TARGET_COLUMN, *TRAINING_FEATURES])
        lo, hi = scaler.stats.select(f"_lo_{TARGET_COLUMN}", f"_hi_{TARGET_COLUMN}").first()
        sequences = training.sequences_from(scaler.transform(ready)).join(dealt, "id")
        sequences = sequences.withColumn("_k", F.xxhash64("id", "date"))
        network = fit_lstm(sequences.where(others), "label_mood", stacked_network("regression", 1, epochs, seed))
        answers = network.transform(sequences.where(~others), ["id", "date"])
        answers = answers.select("id", "date", (F.col("prediction") * (hi - lo) + lo).alias("network"))

        models = {"forest": F.col("prediction"), "network": F.col("network"),
                  "trailing_mean": F.col(f"last_5day_{TARGET_COLUMN}"), "training_mean": F.lit(mean)}
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), p.alias("predicted")) for m, p in models.items()]))
        scored = forest.join(answers, ["id", "date"]).withColumn("_each", each)
        sinks.write_table(scored.select("id", "date", "_each.model", F.col(TARGET_COLUMN).alias("actual"), "_each.predicted"),
                          f"{folder}/predictions/fold={fold}")
        rows.unpersist()

    if len(held) > 1:  # a single participant leaves nobody to learn from
        with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
            list(pool.map(predict, sorted(held)))
        predictions = spark.read.schema(PREDICTIONS).parquet(f"{folder}/predictions")
    else:
        predictions = spark.createDataFrame([], PREDICTIONS)
    error = F.col("predicted") - F.col("actual")
    return predictions.groupBy("model").agg(F.count("*").alias("n_days"), F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"))
