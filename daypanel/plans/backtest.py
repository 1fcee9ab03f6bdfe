"""Backtest of the mood forecast: every week is predicted by models that know only the days before it."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges
from daypanel.operators.impute import fit_iterative, missing_patterns
from daypanel.operators.panel import combine_features
from daypanel.plans import training
from daypanel.plans.experiments import TABULAR_FEATURES, tuned_regressor
from daypanel.presets import COMPOSITES, DROPPED_TOTALS, MIN_RUN_DAYS, MOOD_CLASS_EDGES, TARGET_COLUMN
from daypanel.session import run_folder
from daypanel.sources import sinks

WEEKS_AT_ONCE = 4
PREDICTIONS = "id string, date date, model string, actual double, predicted double"


def filled_as_of(run_days: DataFrame, matrix: list[str], week: dt.date, patterns: set[bytes]) -> DataFrame:
    """The run days up to the end of ``week``, gaps filled by what the days before it teach.

    A run counts as long only if it was long enough before the week began.
    """
    start = F.lit(week)
    known = run_days.where((F.col("date") < start) & (F.date_add("run_start", MIN_RUN_DAYS - 1) < start))
    fill = fit_iterative(known, matrix, patterns=patterns)
    return fill(run_days.where(F.col("date") < F.date_add(start, 7)))


def backtest_mood_forecast(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Errors per week of the tuned forest, the trailing five-day mean and the mean of all earlier days.

    For each week from Monday on, imputation and forest are fitted anew on the days before it. Weeks
    without earlier rows are left out. Every prediction is written to ``predictions``, a folder per week.
    """
    folder = out_dir or run_folder(spark, "backtest_mood_forecast")
    days, matrix = training.long_run_panel(spark, data_dir)
    sinks.write_table(days, f"{folder}/run_days")
    days = spark.read.parquet(f"{folder}/run_days")
    patterns = missing_patterns(days, matrix)
    after_window = days.where(F.datediff("date", "run_start") >= MIN_RUN_DAYS - 1)
    monday = F.to_date(F.date_trunc("week", "date"))
    per_week = after_window.groupBy(monday.alias("week")).agg(F.count("*").alias("n"), F.sum(TARGET_COLUMN).alias("total"))
    known: dict[dt.date, tuple[int, float]] = {}  # for each week, number and sum of the targets before it
    n, total = 0, 0.0
    for row in per_week.orderBy("week").collect():
        if n:
            known[row["week"]] = (n, total)
        n, total = n + row["n"], total + row["total"]

    def predict(week: dt.date) -> None:
        filled = combine_features(filled_as_of(days, matrix, week, patterns), COMPOSITES, DROPPED_TOTALS)
        rows = training.trailing_rows(filled.withColumn("mood_class", bin_by_edges(TARGET_COLUMN, MOOD_CLASS_EDGES)))
        path = f"{folder}/rows/week_start={week}"
        sinks.write_table(rows.repartition("id").sortWithinPartitions("id", "date"), path)  # forests depend on the order of rows
        rows = VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform(spark.read.parquet(path))
        forest = tuned_regressor(seed).fit(rows.where(F.col("date") < F.lit(week)))
        earlier, sum_earlier = known[week]
        models = {"forest": F.col("prediction"), "trailing_mean": F.col(f"last_5day_{TARGET_COLUMN}"),
                  "training_mean": F.lit(sum_earlier / earlier)}
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), p.alias("predicted")) for m, p in models.items()]))
        scored = forest.transform(rows.where(F.col("date") >= F.lit(week))).withColumn("_each", each)
        sinks.write_table(scored.select("id", "date", "_each.model", F.col(TARGET_COLUMN).alias("actual"), "_each.predicted"),
                          f"{folder}/predictions/week_start={week}")

    with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:
        list(pool.map(predict, known))
    sizes = spark.createDataFrame([(w, k[0]) for w, k in known.items()], "week_start date, n_train long")
    if not known:
        predictions = spark.createDataFrame([], f"{PREDICTIONS}, week_start date")
    else:
        predictions = spark.read.schema(f"{PREDICTIONS}, week_start date").parquet(f"{folder}/predictions")
    error = F.col("predicted") - F.col("actual")
    errors = predictions.groupBy("week_start", "model").agg(
        F.count("*").alias("n_test"), F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse")
    )
    return errors.join(sizes, "week_start").select("week_start", "model", "n_train", "n_test", "mae", "mse")
