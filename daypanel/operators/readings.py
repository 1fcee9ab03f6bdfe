"""Operators on single readings: time parts, selections, validity, per-reading caps, cleaning.

Most are a projection or a filter that stays in one codegen stage and whose predicates reach the
Parquet scan where they can. ``usage_intervals`` and ``judge_readings`` shuffle the log once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.columns import clock_code, day_of, is_app_variable, is_valid_reading
from daypanel.presets import APP_PREFIX, LARGE_SECONDS

READING_COLUMNS = ["row_no", "id", "time", "variable", "value"]


def clock_time(column: str) -> Column:
    """``HH:mm:ss.SSSSSS`` of a wall-clock time, whatever the session's time zone."""
    seconds = F.lpad(F.expr(f"extract(SECOND FROM {column})").cast("string"), 9, "0")
    return F.concat(F.format_string("%02d:%02d:", F.hour(column), F.minute(column)), seconds)


def derive_time_parts(readings: DataFrame) -> DataFrame:
    """Add the calendar date and the clock time ``HH:mm:ss.SSSSSS`` of each reading."""
    return readings.select(
        "row_no",
        "id",
        "time",
        day_of("time").alias("date"),
        clock_time("time").alias("time_of_day"),
        "variable",
        "value",
    )


def select_readings(readings: DataFrame, *, variable: str | None = None, prefix: str | None = None,
                    variables: list[str] | None = None, entity: str | None = None) -> DataFrame:
    """Keep readings by exact variable, a name prefix (case-sensitive), a list, or an entity."""
    cond = F.lit(True)
    if variable is not None:
        cond = cond & (F.col("variable") == variable)
    if prefix is not None:
        cond = cond & F.col("variable").startswith(prefix)
    if variables is not None:
        cond = cond & F.col("variable").isin(list(variables))
    if entity is not None:
        cond = cond & (F.col("id") == entity)
    return readings.filter(cond)


def select_app_readings(readings: DataFrame, prefix: str = APP_PREFIX) -> DataFrame:
    return select_readings(readings, prefix=prefix).select(*READING_COLUMNS)


def drop_invalid_readings(readings: DataFrame, prefix: str = APP_PREFIX, min_value: float = 0.0) -> DataFrame:
    """Drop app durations that are null or not above ``min_value``; keep all other readings."""
    return readings.filter(is_valid_reading("variable", "value", prefix, min_value))


def cap_reading_durations(readings: DataFrame, cap: float = LARGE_SECONDS, prefix: str = APP_PREFIX) -> DataFrame:
    """Clip single app durations above ``cap`` to ``cap``; other readings and nulls unchanged."""
    value = F.col("value")
    capped = F.when(is_app_variable("variable", prefix) & (value > F.lit(cap)), F.lit(cap)).otherwise(value)
    return readings.withColumn("value", capped)


def usage_intervals(readings: DataFrame, prefix: str = APP_PREFIX) -> DataFrame:
    """Each non-null app reading as start and end clock codes, numbered within its day.

    The end is the start plus ``value`` seconds, so it wraps past midnight and a negative
    value ends before the start. Numbering is per (id, date) by start code, time, row_no:
    the window partitions by participant and day, which bounds each partition to one day.
    """
    apps = readings.filter(is_app_variable("variable", prefix) & F.col("value").isNotNull())
    end_ts = F.col("time") + F.make_dt_interval(secs=F.col("value"))
    with_codes = apps.select(
        "row_no",
        "id",
        day_of("time").alias("date"),
        "time",
        "variable",
        clock_code("time").alias("start_code"),
        clock_code(end_ts).alias("end_code"),
    )
    w = Window.partitionBy("id", "date").orderBy("start_code", "time", "row_no")
    return with_codes.select(
        "row_no", "id", "date", F.row_number().over(w).cast("int").alias("seq"),
        "variable", "start_code", "end_code",
    )


def mend_variables(readings: DataFrame, declared: DataFrame, out: str = "declared") -> DataFrame:
    """Add ``out``: the declared name that a reading's variable stands for, null if there is none.

    A variable stands for a declared one if both are equal without white space at their ends and
    without regard to case. Of several such names it takes the identical one, else the first in
    text order. ``declared`` holds the names in its column ``variable``.
    """

    def folded(name: str) -> Column:
        return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))

    names = declared.where("variable is not null").groupBy(folded("variable").alias("_folded")).agg(
        F.sort_array(F.collect_set("variable")).alias("_names")
    )
    met = readings.withColumn("_folded", folded("variable")).join(names, "_folded", "left")
    own = F.when(F.array_contains("_names", F.col("variable")), F.col("variable")).otherwise(F.get("_names", F.lit(0)))
    return met.withColumn(out, own).drop("_folded", "_names")


def judge_readings(readings: DataFrame, declared: DataFrame, prefix: str = APP_PREFIX) -> DataFrame:
    """Add ``declared``, the mended variable, and ``reason``, why a clean log leaves the reading out.

    Reasons: ``unknown variable``; ``invalid duration`` for app durations that are not above 0;
    ``repeated`` for all but one of the readings that are left with the same participant, time and
    variable. The one that stays has a value if any does, then the latest arrival, then the highest
    row number. Readings that stay have no reason.
    """
    mended = mend_variables(readings, declared)
    first = F.when(F.col("declared").isNull(), "unknown variable").when(
        ~is_valid_reading("declared", "value", prefix), "invalid duration"
    )
    same = Window.partitionBy("id", "time", "declared", "reason").orderBy(
        F.col("value").isNull(), F.desc("received_at"), F.desc("row_no")
    )
    ranked = mended.withColumn("reason", first).withColumn("_rank", F.row_number().over(same))
    return ranked.withColumn("reason", F.coalesce("reason", F.when(F.col("_rank") > 1, "repeated"))).drop("_rank")


def time_in_use(readings: DataFrame, cap: float = LARGE_SECONDS, prefix: str = APP_PREFIX) -> DataFrame:
    """Seconds of app use per participant and day: added up, and with overlaps counted once.

    A reading covers the time from its start for ``value`` seconds, ``cap`` at most. Stretches are
    cut at full hours, which also parts them at midnight, and those that begin together are merged
    before any are compared. So a group holds one hour of a participant with one row per starting
    time, however many readings a heavy user or a repeated upload brings.
    """
    hour = 3_600_000_000  # microseconds
    valid = readings.filter(is_app_variable("variable", prefix) & (F.col("value") > 0))
    start = (F.hour("time") * 3600 + F.minute("time") * 60).cast("long") * 1_000_000 + (
        F.expr("extract(SECOND FROM time)") * 1_000_000
    ).cast("long")
    length = F.round(F.least("value", F.lit(cap)) * 1_000_000).cast("long")
    spans = valid.select("id", day_of("time").alias("day"), start.alias("start"), (start + length).alias("end")).where("end > start")
    hours = F.sequence(F.expr(f"start div {hour}"), F.expr(f"(end - 1) div {hour}"))
    cut = spans.withColumn("hour", F.explode(hours)).select(
        "id",
        F.expr("date_add(day, cast(hour div 24 as int))").alias("date"),
        (F.col("hour") % 24).alias("hour"),
        (F.greatest("start", F.col("hour") * hour) - F.col("hour") * hour).alias("start"),
        (F.least("end", (F.col("hour") + 1) * hour) - F.col("hour") * hour).alias("end"),
    )
    merged = cut.groupBy("id", "date", "hour", "start").agg(F.max("end").alias("end"), F.sum(F.col("end") - F.col("start")).alias("used"))
    before = Window.partitionBy("id", "date", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    new = merged.withColumn("new", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
    return new.groupBy("id", "date").agg(
        (F.sum("used") / 1_000_000).alias("app_seconds"), (F.sum("new") / 1_000_000).alias("in_use_seconds")
    )
