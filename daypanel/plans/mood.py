"""Jobs on daily mood: classes, labels, runs, the trailing forecast and its scores, the holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges, round_half_even_label
from daypanel.operators import features as feat
from daypanel.operators.metrics import regression_summary
from daypanel.operators.models import holdout_split as _holdout
from daypanel.operators.readings import drop_invalid_readings
from daypanel.operators.runs import daily_target, keep_long_runs, segment_runs
from daypanel.operators.runs import trailing_mood_forecast as _trailing
from daypanel.plans.common import CLEAN_READINGS_SQL, VALID_READINGS_SQL
from daypanel.presets import MIN_RUN_DAYS, MOOD_CLASS_EDGES
from daypanel.session import run_folder
from daypanel.sources import sinks
from daypanel.sources.tables import read_readings

# Daily mean mood per participant and day, the base of every mood query below.
DAILY_MOOD_SQL = f"""
SELECT id, CAST(time AS DATE) AS date, avg(value) AS average_mood
FROM ({CLEAN_READINGS_SQL}) c
WHERE variable = 'mood' AND value IS NOT NULL
GROUP BY id, CAST(time AS DATE)
"""

MOOD_CLASS_CASE_SQL = """
CASE WHEN average_mood = 3.0 THEN 1
     WHEN average_mood > 3.0 AND average_mood <= 6.45 THEN 1
     WHEN average_mood > 6.45 AND average_mood <= 6.9 THEN 2
     WHEN average_mood > 6.9 AND average_mood <= 7.1 THEN 3
     WHEN average_mood > 7.1 AND average_mood <= 7.59 THEN 4
     WHEN average_mood > 7.59 AND average_mood <= 9.333333333333334 THEN 5
END
"""

MOOD_CLASSES_SQL = f"""
SELECT id, date, average_mood, CAST({MOOD_CLASS_CASE_SQL} AS INTEGER) AS mood_class
FROM ({DAILY_MOOD_SQL}) d
"""

ROUND_MOOD_HALF_STEPS_SQL = f"""
SELECT id, date, average_mood, printf('%.1f', round_even(average_mood * 2, 0) / 2) AS mood_label
FROM (
  SELECT id, CAST(time AS DATE) AS date, avg(value) AS average_mood
  FROM ({VALID_READINGS_SQL}) v
  WHERE variable = 'mood' AND value IS NOT NULL
  GROUP BY id, CAST(time AS DATE)
) d
"""

STANDARDIZE_MOOD_SQL = f"""
WITH d AS ({DAILY_MOOD_SQL}),
s AS (SELECT avg(average_mood) AS m, stddev_samp(average_mood) AS sd FROM d)
SELECT id, date, average_mood,
       CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (average_mood - m) / sd END AS z_mood
FROM d, s
"""

MOOD_RUNS_SQL = f"""
WITH d AS ({DAILY_MOOD_SQL}),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT *, min(date) OVER (PARTITION BY id, island) AS run_start,
             count(*) OVER (PARTITION BY id, island) AS run_length FROM g)
SELECT id, date, run_start, CAST(date - run_start + 1 AS INTEGER) AS day_index,
       CAST(run_length AS INTEGER) AS run_length
FROM r
"""

_LONG_RUN_DAYS_SQL = f"""
WITH d AS ({DAILY_MOOD_SQL}),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS island FROM d),
r AS (SELECT *, min(date) OVER (PARTITION BY id, island) AS run_start,
             count(*) OVER (PARTITION BY id, island) AS run_length FROM g)
SELECT id, date, run_start, CAST(date - run_start + 1 AS INTEGER) AS day_index, run_length, average_mood
FROM r WHERE run_length >= 6
"""

LONG_MOOD_RUNS_SQL = f"""
SELECT id, run_start, max(date) AS run_end, CAST(count(*) AS INTEGER) AS n_days, avg(average_mood) AS mean_mood
FROM ({_LONG_RUN_DAYS_SQL}) x GROUP BY id, run_start
"""

TRAILING_MOOD_FORECAST_SQL = f"""
WITH x AS ({_LONG_RUN_DAYS_SQL}),
t AS (SELECT *, avg(average_mood) OVER (PARTITION BY id, run_start ORDER BY date
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last_5day_average_mood
      FROM x)
SELECT id, date, run_start, last_5day_average_mood, average_mood,
       CAST({MOOD_CLASS_CASE_SQL} AS INTEGER) AS mood_class
FROM t WHERE day_index >= 6
"""

CLASS_COUNTS_IN_RUNS_SQL = f"""
SELECT CAST({MOOD_CLASS_CASE_SQL} AS INTEGER) AS mood_class, count(*) AS n_days,
       min(average_mood) AS min_mood, max(average_mood) AS max_mood
FROM ({_LONG_RUN_DAYS_SQL}) x GROUP BY 1
"""

NEXT_DAY_MOOD_SQL = f"""
SELECT id, CAST(date - 1 AS DATE) AS date, average_mood AS next_day_mood FROM ({DAILY_MOOD_SQL}) d
"""

NEXT_DAY_MOOD_LABELS_SQL = f"""
WITH today AS (
  SELECT id, CAST(time AS DATE) AS date, avg(value) AS average_mood
  FROM ({VALID_READINGS_SQL}) v WHERE variable = 'mood' AND value IS NOT NULL
  GROUP BY id, CAST(time AS DATE)
),
tomorrow AS ({NEXT_DAY_MOOD_SQL})
SELECT t.id, t.date, t.average_mood, n.next_day_mood,
       printf('%.1f', round_even(n.next_day_mood * 2, 0) / 2) AS label
FROM today t JOIN tomorrow n ON t.id = n.id AND t.date = n.date
"""

TRAILING_FORECAST_METRICS_SQL = f"""
WITH f AS ({TRAILING_MOOD_FORECAST_SQL}),
s AS (SELECT count(*) AS n, sum(power(average_mood - last_5day_average_mood, 2)) AS sse,
             sum(abs(average_mood - last_5day_average_mood)) AS sae,
             sum(abs(average_mood - last_5day_average_mood) / greatest(abs(average_mood), 2.220446049250313e-16)) AS sape,
             sum(CASE WHEN abs(last_5day_average_mood - average_mood) < 0.1 THEN 1 ELSE 0 END) AS n_within,
             avg(average_mood) AS ybar FROM f),
t AS (SELECT sum(power(average_mood - ybar, 2)) AS sst FROM f, s)
SELECT n, sse / n AS mse, sqrt(sse / n) AS rmse, sae / n AS mae,
       CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2,
       sape / n AS mape, n_within / n AS within_0_1
FROM s, t
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir)


def daily_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_target(_readings(spark, data_dir))


def mood_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant-day's mean mood and its class by the fixed edges (null outside them)."""
    d = daily_mood(spark, data_dir)
    return d.select("id", "date", "average_mood", bin_by_edges("average_mood", MOOD_CLASS_EDGES).alias("mood_class"))


def round_mood_half_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mood over valid readings, rounded to half points (ties to even) as a text label."""
    d = daily_target(drop_invalid_readings(_readings(spark, data_dir)))
    return d.select("id", "date", "average_mood", round_half_even_label("average_mood", 0.5).alias("mood_label"))


def standardize_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each day's mean mood against all mood days (sample deviation)."""
    return feat.standardize(daily_mood(spark, data_dir), "average_mood", "z_mood")


def mood_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive mood days per participant."""
    return segment_runs(daily_mood(spark, data_dir)).select("id", "date", "run_start", "day_index", "run_length")


def long_run_days(spark: SparkSession, data_dir: str, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    return keep_long_runs(segment_runs(daily_mood(spark, data_dir)), min_days)


def long_mood_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least six mood days with their span and mean daily mood."""
    return long_run_days(spark, data_dir).groupBy("id", "run_start").agg(
        F.max("date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg("average_mood").alias("mean_mood"),
    )


def trailing_mood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days after five consecutive mood days: trailing five-day mean, actual mean, class."""
    return _trailing(_readings(spark, data_dir))


def class_counts_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the five mood classes (and null) over the days of long runs."""
    days = long_run_days(spark, data_dir).withColumn("mood_class", bin_by_edges("average_mood", MOOD_CLASS_EDGES))
    return days.groupBy("mood_class").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("average_mood").alias("min_mood"), F.max("average_mood").alias("max_mood")
    )


def quantile_mood_classes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long-run days classed by edges from the deciles (and 0.55) of their own mean mood.

    The edges used are written to ``quantile_edges`` under ``out_dir`` (a new run folder by default).
    """
    path = f"{out_dir or run_folder(spark, 'quantile_mood_classes')}/quantile_edges"
    days = long_run_days(spark, data_dir).select("id", "date", "average_mood")
    sinks.write_table(feat.quantile_edges(days, "average_mood", feat.QUANTILE_CLASS_PROBS), path)
    return feat.bin_by_quantiles(days, "average_mood", spark.read.parquet(path), "quantile_class")


def next_day_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mood day's mean re-keyed to the previous calendar day: tomorrow's target."""
    return feat.shifted_target(daily_mood(spark, data_dir), "average_mood", "next_day_mood", horizon=1)


def next_day_mood_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with today's mood (valid readings) joined to tomorrow's half-point mood label."""
    log = _readings(spark, data_dir)
    today = daily_target(drop_invalid_readings(log))
    tomorrow = feat.shifted_target(daily_target(log), "average_mood", "next_day_mood", horizon=1)
    return today.join(tomorrow, ["id", "date"], "inner").select(
        "id", "date", "average_mood", "next_day_mood",
        round_half_even_label("next_day_mood", 0.5).alias("label"),
    )


def trailing_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing five-day mean scored as a next-day predictor: one row of metrics."""
    f = trailing_mood_forecast(spark, data_dir)
    return regression_summary(f, label="average_mood", prediction="last_5day_average_mood", groups=[],
                              tolerance=0.1, tolerance_column="within_0_1")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    """Seeded exact-size holdout of the forecast days: ceil(25%) test, chosen by key hash."""
    keys = trailing_mood_forecast(spark, data_dir).select("id", "date")
    return _holdout(keys, ["id", "date"], test_fraction, seed).select("id", "date", "split")
