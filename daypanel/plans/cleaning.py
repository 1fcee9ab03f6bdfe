"""Jobs on single readings: time parts, app selection, validity, caps, intervals, name checks, the clean log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import is_valid_reading
from daypanel.operators import readings as ops
from daypanel.plans.common import CLEAN_READINGS_SQL, VALID_READINGS_SQL
from daypanel.session import run_folder
from daypanel.sources import sinks
from daypanel.sources.tables import read_readings, read_specs

DERIVE_TIME_PARTS_SQL = f"""
SELECT row_no, id, time, CAST(time AS DATE) AS date, strftime(time, '%H:%M:%S.%f') AS time_of_day, variable, value
FROM ({CLEAN_READINGS_SQL}) c
"""

SELECT_APP_READINGS_SQL = f"""
SELECT row_no, id, time, variable, value FROM ({CLEAN_READINGS_SQL}) c WHERE starts_with(variable, 'appCat')
"""

DROP_INVALID_READINGS_SQL = f"""
SELECT row_no, id, time, variable, value FROM ({VALID_READINGS_SQL}) v
"""

CAP_READING_DURATIONS_SQL = f"""
SELECT row_no, id, time, variable,
       CASE WHEN starts_with(variable, 'appCat') AND value > 10800 THEN 10800.0 ELSE value END AS value
FROM ({CLEAN_READINGS_SQL}) c
"""

USAGE_INTERVALS_SQL = f"""
WITH a AS (
  SELECT row_no, id, CAST(time AS DATE) AS date, time, variable,
         CAST(hour(time) * 100 + minute(time) AS INTEGER) AS start_code,
         CAST(hour(time + to_microseconds(CAST(round(value * 1000000) AS BIGINT))) * 100
              + minute(time + to_microseconds(CAST(round(value * 1000000) AS BIGINT))) AS INTEGER) AS end_code
  FROM ({CLEAN_READINGS_SQL}) c
  WHERE starts_with(variable, 'appCat') AND value IS NOT NULL
)
SELECT row_no, id, date,
       CAST(row_number() OVER (PARTITION BY id, date ORDER BY start_code, time, row_no) AS INTEGER) AS seq,
       variable, start_code, end_code
FROM a
"""

UNDECLARED_VARIABLES_SQL = """
WITH o AS (SELECT variable, count(*) AS n_rows FROM readings GROUP BY variable)
SELECT o.variable, 'observed_only' AS side, o.n_rows FROM o
WHERE o.variable NOT IN (SELECT variable FROM variable_specs)
UNION ALL
SELECT s.variable, 'declared_only' AS side, CAST(0 AS BIGINT) AS n_rows FROM variable_specs s
WHERE s.variable NOT IN (SELECT variable FROM o)
"""

CLEANING_LOSS_REPORT_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
f AS (SELECT variable, CASE WHEN starts_with(variable, 'appCat') AND (value IS NULL OR value <= 0) THEN 1 ELSE 0 END AS dropped FROM c),
per AS (SELECT variable, count(*) AS n_rows, CAST(sum(dropped) AS BIGINT) AS n_dropped FROM f GROUP BY variable
        UNION ALL SELECT 'ALL', count(*), CAST(sum(dropped) AS BIGINT) FROM f)
SELECT variable, n_rows, n_dropped, 100.0 * n_dropped / n_rows AS pct_dropped FROM per
"""

CLEAN_EVENT_LOG_SQL = r"""
WITH names AS (
  SELECT DISTINCT variable AS declared, lower(regexp_replace(variable, '^\s+|\s+$', '', 'g')) AS folded FROM variable_specs
),
mended AS (
  SELECT r.row_no, r.id, r.time, n.declared AS variable, CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value, r.received_at
  FROM readings r JOIN names n ON n.folded = lower(regexp_replace(r.variable, '^\s+|\s+$', '', 'g'))
  QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY n.declared <> r.variable, n.declared) = 1
)
SELECT * FROM mended WHERE NOT starts_with(variable, 'appCat') OR value > 0
QUALIFY row_number() OVER (PARTITION BY id, time, variable ORDER BY value IS NULL, received_at DESC, row_no DESC) = 1
"""

DAILY_PHONE_TIME_SQL = f"""
WITH spans AS (
  SELECT id, time AS s, time + to_microseconds(CAST(round(least(value, 10800) * 1000000) AS BIGINT)) AS e
  FROM ({CLEAN_READINGS_SQL}) c WHERE starts_with(variable, 'appCat') AND value > 0
),
parts AS (
  SELECT id, CAST(s AS DATE) AS date, s, least(e, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP)) AS e FROM spans
  UNION ALL
  SELECT id, CAST(s AS DATE) + 1, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP), e FROM spans WHERE e > CAST(CAST(s AS DATE) + 1 AS TIMESTAMP)
),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY id, date ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM parts WHERE e > s
)
SELECT id, CAST(date AS DATE) AS date, sum(epoch_us(e) - epoch_us(s)) / 1000000 AS app_seconds,
  sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(seen), 0)), 0)) / 1000000 AS in_use_seconds
FROM reached GROUP BY id, date
"""


def derive_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its calendar date and clock time of day as text."""
    return ops.derive_time_parts(read_readings(spark, data_dir))


def select_app_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose variable starts with the app-category prefix (case-sensitive)."""
    return ops.select_app_readings(read_readings(spark, data_dir))


def drop_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without app durations that are not positive."""
    return ops.drop_invalid_readings(read_readings(spark, data_dir)).select(*ops.READING_COLUMNS)


def cap_reading_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single app durations clipped at three hours; no row dropped."""
    return ops.cap_reading_durations(read_readings(spark, data_dir)).select(*ops.READING_COLUMNS)


def usage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """App readings as start/end clock codes, numbered within each participant-day."""
    return ops.usage_intervals(read_readings(spark, data_dir))


def undeclared_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable names in exactly one of the log and the declared spec, with their row counts."""
    observed = read_readings(spark, data_dir).groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"))
    declared = read_specs(spark, data_dir).select("variable").distinct()
    only_obs = observed.join(F.broadcast(declared), "variable", "left_anti").select(
        "variable", F.lit("observed_only").alias("side"), "n_rows"
    )
    only_decl = declared.join(observed, "variable", "left_anti").select(
        "variable", F.lit("declared_only").alias("side"), F.lit(0).cast("long").alias("n_rows")
    )
    return only_obs.unionByName(only_decl)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable (and in total, as 'ALL'), how many readings the validity rule drops."""
    r = read_readings(spark, data_dir)
    dropped = F.when(is_valid_reading("variable", "value"), 0).otherwise(1)
    per = r.groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(dropped).cast("long").alias("n_dropped"))
    total = per.agg(F.lit("ALL").alias("variable"), F.sum("n_rows").cast("long").alias("n_rows"),
                    F.sum("n_dropped").cast("long").alias("n_dropped"))
    return per.unionByName(total).withColumn("pct_dropped", 100.0 * F.col("n_dropped") / F.col("n_rows"))


def clean_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log with declared variable names, valid durations and each reading once.

    Tables in the run's folder: ``readings``, parted into those that stay (``kept=true``, the clean
    log) and those rejected (``kept=false``, with the variable as stored and the reason), and
    ``rejections``, the share of all readings rejected for each reason and in all.
    """
    folder = out_dir or run_folder(spark, "clean_event_log")
    judged = ops.judge_readings(read_readings(spark, data_dir), read_specs(spark, data_dir))
    kept = F.col("reason").isNull()
    judged = judged.withColumn("variable", F.when(kept, F.col("declared")).otherwise(F.col("variable"))).drop("declared")
    sinks.write_table(judged.withColumn("kept", kept), f"{folder}/readings", partition_by=["kept"])
    stored = spark.read.schema(judged.schema.add("kept", "boolean")).parquet(f"{folder}/readings")
    counts = stored.groupBy("reason").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("n"))), F.lit(0)).alias("n"))
    per_reason = counts.where("reason is not null").join(total.select("n_rows"))  # one row of totals
    report = per_reason.unionByName(total.withColumn("reason", F.lit("ALL")))
    report = report.select("reason", F.col("n").alias("n_rejected"), (100.0 * F.col("n") / F.nullif("n_rows", F.lit(0))).alias("pct_rejected"))
    sinks.write_table(report, f"{folder}/rejections")
    return stored.where("kept").select(*ops.READING_COLUMNS, "received_at")


def daily_phone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of app use per participant and day, as logged and with overlapping use counted once."""
    return ops.time_in_use(read_readings(spark, data_dir))
