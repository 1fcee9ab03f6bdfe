"""Jobs taking delivered export files into the log: ingest, merge by row number, panel refresh.

Re-runs are safe: ingest records the file names it has taken and skips them next time;
the merge writes a new version of the stored log, and the refresh writes the panel rows that
differ from the stored ones, so a rerun after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.columns import day_of
from daypanel.operators.key_filter import MAYBE, marked
from daypanel.operators.panel import cap_columns, daily_features
from daypanel.operators.readings import READING_COLUMNS, drop_invalid_readings
from daypanel.plans.common import spec
from daypanel.session import run_folder, table_folder
from daypanel.sources import sinks
from daypanel.sources.export_files import distinct_lines, parse_lines, split_valid
from daypanel.sources.tables import read_raw_lines, read_readings
from daypanel.sources.versions import current_version, read_changed, read_current, table_exists, write_changes, write_version


def _append_lines(lines: DataFrame, path: str) -> None:
    """Append the lines that the table does not hold yet."""
    if table_exists(lines.sparkSession, path):
        stored = lines.sparkSession.read.schema(lines.schema).parquet(path).select("file_name", "line_no")
        lines = lines.join(stored, ["file_name", "line_no"], "left_anti").select(lines.columns)
    sinks.append_table(lines, path)


def ingest_lines(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Parse the lines of files not taken before; append readings and quarantine; mark files done.

    Tables under ``state_dir``: ``event_log_exports`` (valid readings, appended),
    ``quarantine`` (invalid lines with a reason, appended) and ``done_files`` (file names
    taken, appended last: after a stop before it the files are taken again, and lines that
    were stored already are not stored twice).
    Returns the valid readings of this call.
    """
    done_path = f"{state_dir}/done_files"
    todo = distinct_lines(lines)
    if table_exists(spark, done_path):
        done = spark.read.parquet(done_path).select("file_name").distinct()
        todo = todo.join(done, "file_name", "left_anti")
    parsed = parse_lines(todo).persist()
    try:
        valid, bad = split_valid(parsed)
        _append_lines(valid, f"{state_dir}/event_log_exports")
        _append_lines(bad, f"{state_dir}/quarantine")
        files = todo.select("file_name").distinct().withColumn("done_at", F.localtimestamp())
        sinks.append_table(files, done_path)
        return valid
    finally:
        parsed.unpersist()


def export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings of every delivered export line, one row per (file_name, line_no)."""
    valid, _ = split_valid(parse_lines(distinct_lines(read_raw_lines(spark, data_dir))))
    return valid


def ingest_export_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Parse and validate every delivered export line, each file taken once; quarantine the rest."""
    state = state_dir or run_folder(spark, "ingest_export_files")
    ingest_lines(spark, read_raw_lines(spark, data_dir), state)
    taken = spark.read.parquet(f"{state}/event_log_exports")
    return taken.dropDuplicates(["file_name", "line_no"])


def merged_log(log: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert by row number: an export row replaces the log row with its row_no; others stay."""
    ex = exports.dropDuplicates(["row_no"]).select(*READING_COLUMNS, F.col("file_name").alias("source"))
    kept = log.select(*READING_COLUMNS).join(ex.select("row_no"), "row_no", "left_anti").withColumn("source", F.lit("log"))
    return kept.unionByName(ex)


def merge_export_into_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """The event log with the export readings upserted by row number, written as a new version."""
    root = log_dir or table_folder(spark, "merged_log", data_dir)
    folder = f"{run_folder(spark, 'merge_export_into_log')}/exports"
    sinks.write_table(export_readings(spark, data_dir), folder)  # parsed once, read for both sides of the merge
    merged = merged_log(read_readings(spark, data_dir), spark.read.parquet(folder))
    write_version(merged, root)
    return read_current(spark, root)


def touched_days(log: DataFrame, exports: DataFrame) -> DataFrame:
    """(id, date) of export rows new to the log, and both days of rows replaced with new content."""
    ex = exports.dropDuplicates(["row_no"]).select(*READING_COLUMNS)
    old = log.select(*READING_COLUMNS)
    joined = ex.alias("e").join(old.alias("o"), "row_no", "left")
    new_rows = joined.filter(F.col("o.id").isNull()).select(F.col("e.id").alias("id"), day_of(F.col("e.time")).alias("date"))
    changed = joined.filter(
        F.col("o.id").isNotNull()
        & ~(F.col("e.id").eqNullSafe(F.col("o.id")) & F.col("e.time").eqNullSafe(F.col("o.time"))
            & F.col("e.variable").eqNullSafe(F.col("o.variable")) & F.col("e.value").eqNullSafe(F.col("o.value")))
    )
    changed_days = changed.select(F.explode(F.array(
        F.struct(F.col("e.id").alias("id"), day_of(F.col("e.time")).alias("date")),
        F.struct(F.col("o.id").alias("id"), day_of(F.col("o.time")).alias("date")),
    )).alias("d")).select("d.id", "d.date")
    return new_rows.unionByName(changed_days).distinct()


def recomputed_days(spark: SparkSession, days: DataFrame, merged: DataFrame, data_dir: str) -> DataFrame:
    """The capped panel rows of the listed ``days`` from all their readings in the merged log.

    Readings of most other days are left out before the log is grouped, and those days that remain
    after it, so the log itself is not dealt out for a join.
    """
    s = spec(spark, data_dir)
    key = F.xxhash64("id", "date").alias("_day")
    dated = merged.select("*", day_of("time").alias("date")).select("*", key)
    affected = marked(dated, "_day", days.select(key)).where(MAYBE).drop("date", "_day", MAYBE)
    panel = daily_features(drop_invalid_readings(affected), s).join(days, ["id", "date"], "left_semi")
    return cap_columns(panel, s.caps).select("id", "date", *s.columns)


def refresh_daily_panel(spark: SparkSession, data_dir: str, panel_dir: str | None = None) -> DataFrame:
    """The stored panel of the log, with only those participant-days written anew that the exports change.

    The first call stores the panel. A day whose readings all moved elsewhere leaves it. A rerun finds
    nothing to change.
    """
    root = panel_dir or table_folder(spark, "daily_panel", data_dir)
    s = spec(spark, data_dir)
    log = read_readings(spark, data_dir)
    if current_version(spark, root) is None:
        write_version(cap_columns(daily_features(drop_invalid_readings(log), s), s.caps).select("id", "date", *s.columns), root)
    folder = f"{run_folder(spark, 'refresh_daily_panel')}/exports"
    sinks.write_table(export_readings(spark, data_dir).dropDuplicates(["row_no"]), folder)
    exports = spark.read.parquet(folder)
    # Only log rows that an export may replace are matched by row number; the others stay where they are.
    log = marked(log.select(*READING_COLUMNS), "row_no", exports.select("row_no"))
    replaceable = log.where(MAYBE).drop(MAYBE).persist()
    days = touched_days(replaceable, exports).persist()
    merged = merged_log(replaceable, exports).drop("source").unionByName(log.where(~F.col(MAYBE)).drop(MAYBE))
    rows = recomputed_days(spark, days, merged, data_dir).persist()
    try:
        write_changes(rows, root, ["id", "date"], gone=days)
    finally:
        for held in (rows, days, replaceable):
            held.unpersist()
    return read_changed(spark, root, ["id", "date"])
