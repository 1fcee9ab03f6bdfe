"""Readers for the study's tables, with declared schemas and NaN turned into null on the way in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.columns import nan_to_null

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType(), False),
        T.StructField("id", T.StringType(), False),
        T.StructField("time", T.TimestampNTZType(), False),
        T.StructField("variable", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

SPECS_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType(), False),
        T.StructField("daily_column", T.StringType(), False),
        T.StructField("aggregate", T.StringType(), False),
        T.StructField("daily_cap", T.DoubleType(), True),
        T.StructField("composite", T.StringType(), True),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("task", T.StringType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("label", T.DoubleType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("probabilities", T.ArrayType(T.DoubleType()), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The declared schema is applied by the Parquet reader; projections and filters
    # written after this still prune columns and push down into the scan.
    return spark.read.schema(schema).parquet(path)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log: ``row_no, id, time, variable, value, received_at`` with NaN as null."""
    df = _read(spark, table_path(data_dir, "readings"), READINGS_SCHEMA)
    return df.withColumn("value", nan_to_null("value"))


def read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "variable_specs"), SPECS_SCHEMA)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model outputs; NaN in label or prediction is treated as a scoring failure (null)."""
    df = _read(spark, table_path(data_dir, "predictions"), PREDICTIONS_SCHEMA)
    return df.withColumn("label", nan_to_null("label")).withColumn("prediction", nan_to_null("prediction"))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "raw_log_lines"), RAW_LINES_SCHEMA)


def read_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed training logs, one row per line."""
    path = table_path(data_dir, "training_log_lines")
    return _read(spark, path, T.StructType.fromDDL("log_name string, line_no bigint, line string"))


def read_event_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """An event log exported as CSV: unnamed index column, then ``id, time, variable, value``.

    The schema is declared, not inferred: text that is not a number (``NA``, empty) becomes
    null and ``NaN`` becomes null too, so every reading keeps its row.
    """
    raw = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .schema("row_no STRING, id STRING, time STRING, variable STRING, value STRING")
        .csv(path)
    )
    value = F.trim(F.col("value"))
    return raw.select(
        F.expr("try_cast(trim(row_no) as bigint)").alias("row_no"),
        F.col("id"),
        F.expr("try_cast(replace(trim(time), 'T', ' ') as timestamp_ntz)").alias("time"),
        F.col("variable"),
        nan_to_null(F.expr("try_cast(trim(value) as double)")).alias("value"),
    ).withColumn("value", F.when(value.isin("NA", "", "NaN"), F.lit(None).cast("double")).otherwise(F.col("value")))
