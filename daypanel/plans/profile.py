"""Profiling jobs over the raw event log, and the combined profiling pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import day_of
from daypanel.operators import profile as prof
from daypanel.operators.runs import daily_target, segment_runs
from daypanel.plans.cleaning import undeclared_variables
from daypanel.plans.common import CLEAN_READINGS_SQL
from daypanel.session import run_folder
from daypanel.sources import sinks
from daypanel.sources.tables import read_readings

DATASET_SUMMARY_SQL = """
SELECT count(*) AS n_readings, count(DISTINCT id) AS n_participants, count(DISTINCT CAST(time AS DATE)) AS n_days,
       count(DISTINCT (id, CAST(time AS DATE))) AS n_participant_days, count(DISTINCT variable) AS n_variables,
       min(CAST(time AS DATE)) AS first_day, max(CAST(time AS DATE)) AS last_day
FROM readings
"""

VALUE_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT variable, value FROM ({CLEAN_READINGS_SQL}) c WHERE value IS NOT NULL),
r AS (SELECT variable, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM v GROUP BY variable),
rw AS (SELECT variable, lo, (hi - lo) / 30 AS w FROM r),
c AS (SELECT v.variable, CAST(least(floor((v.value - rw.lo) / rw.w), 29) AS INTEGER) AS bin, count(*) AS cnt
      FROM v JOIN rw USING (variable) GROUP BY 1, 2),
g AS (SELECT variable, lo, w, CAST(b AS INTEGER) AS bin FROM rw, range(30) t(b))
SELECT g.variable, g.bin, g.lo + g.bin * g.w AS bin_start, g.lo + (g.bin + 1) * g.w AS bin_end,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON c.variable = g.variable AND c.bin = g.bin
"""

BOXPLOT_STATS_SQL = f"""
WITH v AS (SELECT variable, value FROM ({CLEAN_READINGS_SQL}) c WHERE value IS NOT NULL),
q AS (SELECT variable, count(*) AS n_values, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY variable)
SELECT q.variable, q.n_values, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (variable)
GROUP BY q.variable, q.n_values, q.q1, q.median, q.q3
"""

DURATION_THRESHOLD_AUDIT_SQL = f"""
WITH a AS (
  SELECT variable, count(value) AS total_cnt, count(*) FILTER (WHERE value < 0) AS n_neg,
         count(*) FILTER (WHERE value < 1) AS n_small, count(*) FILTER (WHERE value > 10800) AS n_large
  FROM ({CLEAN_READINGS_SQL}) c WHERE starts_with(variable, 'appCat') GROUP BY variable)
SELECT variable, total_cnt, n_neg, n_small, n_large,
       100.0 * n_neg / total_cnt AS neg_percentage, 100.0 * n_small / total_cnt AS small_percentage,
       100.0 * n_large / total_cnt AS large_percentage
FROM a WHERE n_neg + n_small + n_large > 0
"""

COVERAGE_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT id, CAST(time AS DATE) AS date FROM readings),
v AS (SELECT DISTINCT variable FROM readings),
c AS (SELECT id, CAST(time AS DATE) AS date, variable, count(*) AS n FROM readings GROUP BY 1, 2, 3)
SELECT d.id, d.date, v.variable, coalesce(c.n, 0) AS n_readings
FROM d CROSS JOIN v LEFT JOIN c ON c.id = d.id AND c.date = d.date AND c.variable = v.variable
"""

DAILY_RECORD_COUNTS_SQL = """
WITH i AS (SELECT DISTINCT id FROM readings),
d AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM readings),
c AS (SELECT id, CAST(time AS DATE) AS date, count(*) AS n FROM readings GROUP BY 1, 2)
SELECT i.id, d.date, coalesce(c.n, 0) AS n_readings
FROM i CROSS JOIN d LEFT JOIN c ON c.id = i.id AND c.date = d.date
"""

ROLLING_RECORD_COUNTS_SQL = f"""
WITH g AS ({DAILY_RECORD_COUNTS_SQL})
SELECT id, date, n_readings,
       CASE WHEN count(*) OVER w = 5 THEN avg(n_readings) OVER w END AS rolling_mean_5
FROM g WINDOW w AS (PARTITION BY id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

PARTICIPANT_RECORD_TOTALS_SQL = """
SELECT id, CAST(time AS DATE) AS date, count(*) AS n_readings FROM readings GROUP BY 1, 2
UNION ALL
SELECT id, NULL AS date, count(*) AS n_readings FROM readings GROUP BY 1
"""

DAILY_USAGE_HOURS_SQL = f"""
WITH a AS (SELECT id, CAST(time AS DATE) AS date, value FROM ({CLEAN_READINGS_SQL}) c
           WHERE starts_with(variable, 'appCat') AND value > 0),
i AS (SELECT DISTINCT id FROM a), d AS (SELECT DISTINCT date FROM a),
s AS (SELECT id, date, sum(value) / 3600.0 AS h FROM a GROUP BY 1, 2)
SELECT i.id, d.date, coalesce(s.h, 0.0) AS usage_hours
FROM i CROSS JOIN d LEFT JOIN s ON s.id = i.id AND s.date = d.date
"""

QUESTIONNAIRE_COOCCURRENCE_SQL = """
WITH d AS (SELECT id, CAST(time AS DATE) AS date,
                  bool_or(variable = 'mood') AS m, bool_or(variable = 'circumplex.arousal') AS a,
                  bool_or(variable = 'circumplex.valence') AS v, bool_or(variable = 'activity') AS act,
                  bool_or(variable = 'screen') AS s
           FROM readings GROUP BY 1, 2)
SELECT count(*) FILTER (WHERE m) AS n_mood_days,
       CASE WHEN count(*) FILTER (WHERE m) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE m AND a AND v)) / (count(*) FILTER (WHERE m)) END AS share_arousal_valence,
       CASE WHEN count(*) FILTER (WHERE m) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE m AND act)) / (count(*) FILTER (WHERE m)) END AS share_activity,
       CASE WHEN count(*) FILTER (WHERE m) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE m AND s)) / (count(*) FILTER (WHERE m)) END AS share_screen
FROM d
"""

DUPLICATE_READINGS_SQL = f"""
SELECT id, time, variable, count(*) AS n_rows, count(DISTINCT value) AS n_distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       (count(value) = 0) OR (count(value) = count(*) AND count(DISTINCT value) = 1) AS identical
FROM ({CLEAN_READINGS_SQL}) c
GROUP BY id, time, variable HAVING count(*) > 1
"""

PROFILE_EVENT_LOG_SQL = f"""
SELECT variable, count(*) AS n_rows, count(value) AS n_values, count(*) - count(value) AS n_null,
       min(value) AS min, max(value) AS max, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS stddev
FROM ({CLEAN_READINGS_SQL}) c GROUP BY variable
"""

RUN_TRIM_REPORT_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
days AS (SELECT id, CAST(time AS DATE) AS date, count(*) AS n FROM c GROUP BY 1, 2),
md AS (SELECT DISTINCT id, CAST(time AS DATE) AS date FROM c WHERE variable = 'mood' AND value IS NOT NULL),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS island FROM md),
r AS (SELECT *, min(date) OVER (PARTITION BY id, island) AS run_start,
             count(*) OVER (PARTITION BY id, island) AS run_length FROM g),
lr AS (SELECT id, date, run_start FROM r WHERE run_length >= 6)
SELECT d.id, count(*) AS n_days,
       count(*) FILTER (WHERE d.date IN (SELECT date FROM md WHERE md.id = d.id)) AS n_mood_days,
       count(lr.date) AS n_run_days, count(DISTINCT lr.run_start) AS n_runs,
       CAST(sum(d.n) AS BIGINT) AS n_readings, CAST(coalesce(sum(d.n) FILTER (WHERE lr.date IS NOT NULL), 0) AS BIGINT) AS n_run_readings
FROM days d LEFT JOIN lr ON lr.id = d.id AND lr.date = d.date
GROUP BY d.id
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: readings, participants, days, participant-days, variables, first and last day."""
    return prof.dataset_summary(_log(spark, data_dir))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset summary with approximate distinct counts (about 1% relative error)."""
    return prof.approx_dataset_summary(_log(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per variable over its raw non-null values."""
    return prof.histogram(_log(spark, data_dir), "variable", "value", 30)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per variable (exact, interpolated quartiles)."""
    return prof.boxplot_stats(_log(spark, data_dir), "variable", "value")


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per variable with rank error under 0.1% of its values."""
    return prof.approx_quartiles(_log(spark, data_dir), "variable", "value", accuracy=1000)


def duration_threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, sub-second and over-three-hour app durations per app variable."""
    return prof.threshold_audit(_log(spark, data_dir))


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per participant-day and variable, the full product, zeros included."""
    return prof.coverage_matrix(_log(spark, data_dir))


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per participant and date over the dense participant-by-observed-date grid."""
    return prof.daily_record_counts(_log(spark, data_dir))


def rolling_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row rolling mean of each participant's daily counts on the dense grid."""
    return prof.rolling_record_counts(_log(spark, data_dir))


def participant_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day reading counts and one total row per participant (date null)."""
    return prof.participant_record_totals(_log(spark, data_dir))


def daily_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of positive app usage per participant and day on the dense app-user grid."""
    return prof.daily_usage_hours(_log(spark, data_dir))


def questionnaire_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of mood days that also have arousal and valence, activity, and screen readings."""
    return prof.cooccurrence(_log(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of readings sharing participant, exact time and variable, described."""
    return prof.duplicate_groups(_log(spark, data_dir))


def run_trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: days, mood days, long-run days, runs, readings and readings on run days."""
    log = _log(spark, data_dir)
    days = log.groupBy("id", day_of("time").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    mood = segment_runs(daily_target(log)).withColumn("is_long", F.col("run_length") >= 6)
    joined = days.join(mood.select("id", "date", "run_start", "is_long"), ["id", "date"], "left")
    run_day = F.coalesce(F.col("is_long"), F.lit(False))
    return joined.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("run_start").alias("n_mood_days"),
        F.count(F.when(run_day, 1)).alias("n_run_days"),
        F.countDistinct(F.when(run_day, F.col("run_start"))).alias("n_runs"),
        F.sum("n").cast("long").alias("n_readings"),
        F.coalesce(F.sum(F.when(run_day, F.col("n"))), F.lit(0)).cast("long").alias("n_run_readings"),
    )


def profile_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-variable statistics of the raw log; writes the other profile tables beside them.

    Written under ``out_dir`` (a new run folder by default): dataset_summary,
    duration_threshold_audit, questionnaire_cooccurrence, duplicate_readings,
    value_histograms, undeclared_variables and variable_stats.
    """
    out = out_dir or run_folder(spark, "profile_event_log")
    log = _log(spark, data_dir).persist()
    try:
        sinks.write_table(prof.dataset_summary(log), f"{out}/dataset_summary")
        sinks.write_table(prof.threshold_audit(log), f"{out}/duration_threshold_audit")
        sinks.write_table(prof.cooccurrence(log), f"{out}/questionnaire_cooccurrence")
        sinks.write_table(prof.duplicate_groups(log), f"{out}/duplicate_readings")
        sinks.write_table(prof.histogram(log, "variable", "value", 30), f"{out}/value_histograms")
        sinks.write_table(undeclared_variables(spark, data_dir), f"{out}/undeclared_variables")
        sinks.write_table(prof.variable_stats(log), f"{out}/variable_stats")
    finally:
        log.unpersist()
    return spark.read.parquet(f"{out}/variable_stats")


DAILY_VARIABLE_COUNTS_SQL = """
SELECT i.id, d.date, count(r.id) AS n_readings
FROM (SELECT DISTINCT id FROM readings) i CROSS JOIN (SELECT DISTINCT CAST(time AS DATE) AS date FROM readings) d
LEFT JOIN readings r ON r.id = i.id AND CAST(r.time AS DATE) = d.date AND r.variable = 'mood'
GROUP BY i.id, d.date
"""

MISSING_MOOD_PERIODS_SQL = """
WITH d AS (
  SELECT id, CAST(time AS DATE) AS date, count(*) AS n, count(*) FILTER (WHERE variable = 'mood' AND NOT isnan(value)) AS moods
  FROM readings GROUP BY ALL
),
s AS (SELECT id, min(date) AS lo, max(date) AS hi FROM d GROUP BY id),
g AS (SELECT id, lo, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
m AS (
  SELECT g.*, d.n, g.date - CAST(row_number() OVER (PARTITION BY g.id ORDER BY g.date) AS INT) AS island
  FROM g LEFT JOIN d ON d.id = g.id AND d.date = g.date WHERE coalesce(d.moods, 0) = 0
)
SELECT id, min(date) AS period_start, max(date) AS period_end, CAST(count(*) AS INT) AS n_days,
  CAST(count(n) AS INT) AS n_data_days, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_readings,
  CASE WHEN min(date) = lo AND max(date) = hi THEN 'whole' WHEN min(date) = lo THEN 'leading'
       WHEN max(date) = hi THEN 'trailing' ELSE 'inner' END AS position
FROM m GROUP BY id, lo, hi, island
"""

ERROR_SOURCE_REPORT_SQL = """
WITH r AS (
  SELECT id, variable, CAST(CAST(time AS DATE) AS VARCHAR) AS date,
    starts_with(variable, 'appCat') AND (value IS NULL OR isnan(value) OR value <= 0 OR value > 10800) AS bad
  FROM readings
),
m AS (
  SELECT 'participant' AS dimension, id AS member, variable, bad FROM r
  UNION ALL SELECT 'variable', variable, variable, bad FROM r
  UNION ALL SELECT 'date', date, variable, bad FROM r
)
SELECT dimension, member, count(*) AS n_readings, count(*) FILTER (WHERE bad) AS n_errors,
  100.0 * count(*) FILTER (WHERE bad) / count(*) AS pct_errors, count(DISTINCT variable) AS n_variables,
  count(DISTINCT variable) FILTER (WHERE bad) AS n_error_variables
FROM m GROUP BY dimension, member
"""


def daily_variable_counts(spark: SparkSession, data_dir: str, variable: str = "mood") -> DataFrame:
    """Readings of one variable per participant and observed date, to see where its reports are missing."""
    return prof.daily_record_counts(_log(spark, data_dir), variable)


def missing_mood_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days without a mood answer, and whether the phone still sent data on them."""
    return prof.missing_periods(_log(spark, data_dir), "mood")


def error_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid app durations by participant, by variable and by date, to find where they come from."""
    return prof.error_sources(_log(spark, data_dir))
