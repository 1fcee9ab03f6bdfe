"""The daily forecast: take in new exports, learn from the whole history, predict each participant's next mood."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges
from daypanel.operators.runs import daily_target
from daypanel.plans import training
from daypanel.plans.experiments import TABULAR_FEATURES, tuned_regressor
from daypanel.plans.export import ingest_lines, merged_log
from daypanel.presets import MOOD_CLASS_EDGES, TARGET_COLUMN, TRAINING_FEATURES, WINDOW_DAYS
from daypanel.session import run_folder
from daypanel.sources.tables import read_raw_lines, read_readings
from daypanel.sources.versions import read_current, write_version


def _kept(table: DataFrame, path: str) -> DataFrame:
    """``table`` stored as the newest version at ``path`` and read back."""
    write_version(table, path)
    return read_current(table.sparkSession, path)


def day_after_last_run(run_days: DataFrame, log: DataFrame) -> DataFrame:
    """The forecast inputs of each participant whose last mood day ends a long run.

    ``run_days`` are the days of long runs. One row per participant: the day after the run and the
    means over its last five days, named as in the training rows.
    """
    last = daily_target(log).groupBy("id").agg(F.max("date").alias("last_day"))
    recent = run_days.join(last, "id").filter(F.col("date") > F.date_sub("last_day", WINDOW_DAYS))
    means = [F.avg(c).alias(f"last_5day_{c}") for c in [TARGET_COLUMN, *TRAINING_FEATURES]]
    runs = recent.groupBy("id", "run_start", "last_day").agg(F.max("date").alias("run_end"), *means)
    return runs.filter(F.col("run_end") == F.col("last_day")).withColumn("date", F.date_add("run_end", 1))


def forecast_next_mood(spark: SparkSession, data_dir: str, seed: int = 42, state_dir: str | None = None) -> DataFrame:
    """Forecast each participant's mood for the day after their last run, from the log and all exports.

    Tables under ``state_dir`` (a new run folder by default): those of ``export.ingest_lines``, and
    the versioned ``event_log``, ``run_days`` and ``forecasts``. A rerun takes no file again and
    replaces the forecasts by equal ones.
    """
    state = state_dir or run_folder(spark, "forecast_next_mood")
    ingest_lines(spark, read_raw_lines(spark, data_dir), state)
    exports = spark.read.parquet(f"{state}/event_log_exports")
    log = _kept(merged_log(read_readings(spark, data_dir), exports), f"{state}/event_log")
    days = _kept(training.composite_run_days(spark, data_dir, log), f"{state}/run_days")
    assemble = VectorAssembler(inputCols=TABULAR_FEATURES, outputCol="features").transform
    history, latest = assemble(training.trailing_rows(days)), assemble(day_after_last_run(days, log))
    # Without any long run there is nothing to learn from, and nobody to forecast for either.
    known = latest.withColumn("prediction", F.lit(None).cast("double")) if history.isEmpty() else (
        tuned_regressor(seed).fit(history).transform(latest))
    forecasts = known.select("id", "date", "last_5day_average_mood", F.col("prediction").alias("predicted_mood"),
                             bin_by_edges("prediction", MOOD_CLASS_EDGES).alias("predicted_class"))
    return _kept(forecasts, f"{state}/forecasts")
