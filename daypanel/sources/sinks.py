"""Writers for stage outputs, predictions and run metrics, and the CSV feature-table reader.

Every batch writer writes into a folder that does not exist yet (jobs take a fresh run
folder), so no write ever deletes an earlier result; appends go to tables that only grow.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("split", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("task", T.StringType(), True),
        T.StructField("params", T.StringType(), True),
        T.StructField("metric", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write a stage output to a new folder (fails rather than replace an existing one)."""
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def write_predictions(df: DataFrame, path: str, keys: Sequence[str], label: str, prediction: str) -> None:
    """Actual and predicted value per scored row, with its keys."""
    write_table(df.select(*keys, F.col(label).alias("actual"), F.col(prediction).alias("predicted")), path)


def append_run_metrics(spark: SparkSession, path: str, run_id: str, rows: Sequence[dict]) -> DataFrame:
    """Append ``(run, split, model, task, params, metric, value, logged_at)`` rows to the run log.

    ``rows`` are a handful of metric values per run (computed by Spark aggregates); the
    time logged is the moment of the append.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    data = [
        (run_id, r.get("split"), r.get("model"), r.get("task"), r.get("params"), r["metric"],
         None if r.get("value") is None else float(r["value"]), now)
        for r in rows
    ]
    df = spark.createDataFrame(data, RUN_METRICS_SCHEMA)
    append_table(df, path)
    return df


def write_indexed_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with a leading unnamed row-index column (unique per row, not consecutive)."""
    indexed = df.select(F.monotonically_increasing_id().alias("_index"), *df.columns)
    (indexed.withColumnRenamed("_index", "")
     .write.mode("errorifexists").option("header", "true").csv(path))


def read_feature_table(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV with inferred types, dropping the unnamed index column.

    Numeric columns that happen to hold only whole numbers are read as double. ``types`` names
    the type of columns whose text can mislead, such as ids with leading zeros or columns
    without any value.
    """
    reader = spark.read.option("header", "true")
    inferred = reader.option("inferSchema", "true").csv(path).schema
    whole = (T.IntegerType, T.LongType, T.DecimalType, T.FloatType)
    known = {f.name: "double" if isinstance(f.dataType, whole) else f.dataType.simpleString() for f in inferred} | (types or {})
    schema = T.StructType([T.StructField(f.name, T.DataType.fromDDL(known[f.name])) for f in inferred])
    df = reader.option("inferSchema", "false").schema(schema).csv(path)
    return df.drop(*[c for c in df.columns if c in ("", "_c0") or c.startswith("Unnamed")])
