"""Structured Streaming jobs: the daily panel, the duration audit and the export ingest, kept current.

Each job reads files landing in a folder, keeps its state in a checkpoint folder, and
writes what changed per micro-batch (``foreachBatch``) to an append-only table tagged with
the batch id. Readers take the newest batch per key, so a micro-batch replayed after a
restart writes the same rows again and changes nothing. No watermark is set: a reading
that arrives days late still updates its day, which is what the panel needs; the state is
one small row per participant-day (or per variable), not per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.columns import day_of, is_app_variable, nan_to_null
from daypanel.operators.panel import _daily_aggregates
from daypanel.operators.profile import finish_threshold_audit
from daypanel.operators.readings import drop_invalid_readings
from daypanel.plans.export import ingest_lines
from daypanel.presets import LARGE_SECONDS, SMALL_SECONDS, PanelSpec
from daypanel.sources.tables import RAW_LINES_SCHEMA, READINGS_SCHEMA


def _append_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest micro-batch per key (replayed batches hold identical rows)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return table.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "_batch")


def reading_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Readings landing as Parquet files in ``inbox``, NaN read as null."""
    s = spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
    return s.withColumn("value", nan_to_null("value"))


def panel_updates(readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Streaming aggregate of the uncapped daily panel (same rule and columns as the batch panel)."""
    valid = drop_invalid_readings(readings)
    return valid.groupBy("id", day_of("time").alias("date")).agg(*_daily_aggregates(spec))


def run_daily_panel(spark: SparkSession, inbox: str, checkpoint: str, table: str, spec: PanelSpec,
                    files_per_batch: int = 1) -> DataFrame:
    """Process every reading landed so far (restartable) and return the current panel."""
    q = (
        panel_updates(reading_stream(spark, inbox, files_per_batch), spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batches(table))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_per_key(spark.read.parquet(table), ["id", "date"]).select("id", "date", *spec.columns)


def audit_updates(readings: DataFrame, small: float = SMALL_SECONDS, large: float = LARGE_SECONDS) -> DataFrame:
    v = F.col("value")
    return readings.filter(is_app_variable("variable")).groupBy("variable").agg(
        F.count(v).alias("total_cnt"),
        F.count(F.when(v < 0, 1)).alias("n_neg"),
        F.count(F.when(v < F.lit(small), 1)).alias("n_small"),
        F.count(F.when(v > F.lit(large), 1)).alias("n_large"),
    )


def run_threshold_audit(spark: SparkSession, inbox: str, checkpoint: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the per-variable duration audit current; returns the audit over all readings so far."""
    q = (
        audit_updates(reading_stream(spark, inbox, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batches(table))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return finish_threshold_audit(latest_per_key(spark.read.parquet(table), ["variable"]))


def run_export_ingest(spark: SparkSession, inbox: str, checkpoint: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest export files as they land; each file name is taken once across batches and restarts.

    Every micro-batch goes through the batch ingest (which skips file names already done,
    appends valid readings and quarantined lines, then records the files), so the final
    readings equal a one-shot ingest of all files.
    """
    lines = spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_lines(df.sparkSession, df, state_dir)

    q = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch).trigger(availableNow=True).start()
    q.awaitTermination()
    taken = spark.read.parquet(f"{state_dir}/event_log_exports")
    return taken.dropDuplicates(["file_name", "line_no"])


EXPORT_COLUMNS = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
