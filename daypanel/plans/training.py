"""Training tables: long-run panel days, imputation, composites, trailing means, sequences, MI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges
from daypanel.operators import features as feat
from daypanel.operators.impute import impute_iterative as _iterative
from daypanel.operators.impute import impute_knn as _knn
from daypanel.operators.information import mutual_information as _mi
from daypanel.operators.panel import combine_features
from daypanel.operators.profile import histogram
from daypanel.operators.runs import keep_long_runs, segment_runs, sliding_sequences, trailing_mean
from daypanel.plans.common import panels
from daypanel.presets import COMPOSITES, DROPPED_TOTALS, IMPUTED_COLUMNS, MOOD_CLASS_EDGES, TARGET_COLUMN, TRAINING_FEATURES
from daypanel.session import checkpoint_dir, run_folder
from daypanel.sources import sinks

KEYS = ["id", "date"]


def long_run_panel(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Capped panel days with a mood, in runs of at least six days, with ``run_start``.

    Returns the rows and the imputation matrix: the value columns except the target. ``readings``
    replace the log of the data folder, if given.
    """
    p = panels(spark, data_dir, readings)
    days = p.capped.filter(F.col(TARGET_COLUMN).isNotNull())
    runs = keep_long_runs(segment_runs(days)).drop("run_length", "day_index")
    return runs, p.spec.value_columns_without_target


def _imputed_iterative(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    rows, matrix = long_run_panel(spark, data_dir, readings)
    return _iterative(rows, matrix, keys=KEYS)


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run days with missing arousal, valence and activity filled by chained Bayesian ridge."""
    return _imputed_iterative(spark, data_dir).select(*KEYS, *IMPUTED_COLUMNS)


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run days with missing means filled from the five nearest days (all participants)."""
    rows, matrix = long_run_panel(spark, data_dir)
    return _knn(rows, matrix, IMPUTED_COLUMNS, KEYS, k=5).select(*KEYS, *IMPUTED_COLUMNS)


def impute_knn_by_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour imputation with donors restricted to the same participant."""
    rows, matrix = long_run_panel(spark, data_dir)
    return _knn(rows, matrix, IMPUTED_COLUMNS, KEYS, k=5, block="id").select(*KEYS, *IMPUTED_COLUMNS)


def imputation_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spearman correlation with mood of each imputed column, per method; writes histograms."""
    checkpoint_dir(spark)
    rows = long_run_panel(spark, data_dir)[0].checkpoint()
    mood = rows.select(*KEYS, TARGET_COLUMN)
    methods = {
        "observed": rows.select(*KEYS, *IMPUTED_COLUMNS),
        "iterative": impute_iterative(spark, data_dir),
        "knn": impute_knn(spark, data_dir),
    }
    results = []
    long_parts = []
    for name, frame in methods.items():
        frame = frame.checkpoint()  # correlations and histograms share one imputation
        joined = frame.join(mood, KEYS)
        r = feat.spearman_pairs(joined, [*IMPUTED_COLUMNS, TARGET_COLUMN],
                                pairs=[(c, TARGET_COLUMN) for c in IMPUTED_COLUMNS])
        results.append(r.select(F.lit(name).alias("method"), F.col("column_a").alias("column"), "n_pairs", "rho"))
        long_parts.append(frame.unpivot(KEYS, IMPUTED_COLUMNS, "column", "value")
                          .select(F.concat_ws(":", F.lit(name), "column").alias("series"), "value"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    values = long_parts[0]
    for part in long_parts[1:]:
        values = values.unionByName(part)
    folder = out_dir or run_folder(spark, "imputation_comparison")
    sinks.write_table(histogram(values, "series", "value", 50), f"{folder}/histograms")
    return out


def composite_run_days(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Imputed days of long runs with the composite features and the mood class."""
    filled = _imputed_iterative(spark, data_dir, readings)
    return combine_features(filled, COMPOSITES, DROPPED_TOTALS).withColumn(
        "mood_class", bin_by_edges(TARGET_COLUMN, MOOD_CLASS_EDGES)
    )


TEMPORAL_COLUMNS = ["id", "date", "run_start", "mood_class", TARGET_COLUMN, *TRAINING_FEATURES]
TABULAR_COLUMNS = ["id", "date", "run_start", "mood_class", TARGET_COLUMN,
                   *[f"last_5day_{c}" for c in [TARGET_COLUMN, *TRAINING_FEATURES]]]
UNSCALED = ["id", "date", "run_start", "mood_class"]


def temporal_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return composite_run_days(spark, data_dir).select(*TEMPORAL_COLUMNS)


def tabular_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_rows(composite_run_days(spark, data_dir))


def trailing_rows(days: DataFrame) -> DataFrame:
    """Each run day after the fifth with the means of mood and features over its five previous days."""
    idx = F.datediff("date", "run_start") + 1
    trailing = {f"last_5day_{c}": trailing_mean(c) for c in [TARGET_COLUMN, *TRAINING_FEATURES]}
    return days.withColumns(trailing).filter(idx > 5).select(*TABULAR_COLUMNS)


def _scaled(df: DataFrame) -> DataFrame:
    return feat.minmax_scale(df, [c for c in df.columns if c not in UNSCALED])


def build_temporal_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One imputed, composited row per long-run day; writes the unscaled and scaled tables."""
    folder = out_dir or run_folder(spark, "build_temporal_training_set")
    t = temporal_set(spark, data_dir)
    sinks.write_table(t, f"{folder}/temporal")
    sinks.write_table(_scaled(spark.read.parquet(f"{folder}/temporal")), f"{folder}/temporal_scaled")
    return spark.read.parquet(f"{folder}/temporal")


def build_tabular_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trailing five-day means of mood and the ten features per long-run day; writes both scalings."""
    folder = out_dir or run_folder(spark, "build_tabular_training_set")
    t = tabular_set(spark, data_dir)
    sinks.write_table(t, f"{folder}/tabular")
    sinks.write_table(_scaled(spark.read.parquet(f"{folder}/tabular")), f"{folder}/tabular_scaled")
    return spark.read.parquet(f"{folder}/tabular")


def scaled_temporal_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(temporal_set(spark, data_dir))


def scaled_tabular_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(tabular_set(spark, data_dir))


def sequences_from(scaled_temporal: DataFrame) -> DataFrame:
    seq = sliding_sequences(scaled_temporal, TRAINING_FEATURES)
    return seq.select(
        "id", "run_start", "date", "sequence",
        (F.col("mood_class") - 1).cast("int").alias("label_class"),
        F.col(TARGET_COLUMN).alias("label_mood"),
    )


def mood_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five-day window of scaled features in a long run, labelled with the next day."""
    return sequences_from(scaled_temporal_set(spark, data_dir))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kraskov mutual information of each training feature with daily mean mood."""
    checkpoint_dir(spark)
    t = scaled_temporal_set(spark, data_dir).checkpoint(eager=True)
    return _mi(t, TRAINING_FEATURES, TARGET_COLUMN, KEYS, k=3)


def select_k_best_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Features ranked by mutual information with mood, the best ``k`` kept."""
    from pyspark.sql import Window

    scores = mutual_information(spark, data_dir)
    w = Window.orderBy(F.desc("score"), "feature")
    # One row per feature: the ranking window spans a list of feature names, not data rows.
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
