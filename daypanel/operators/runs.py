"""Runs of consecutive days and the windows over them.

Every window here runs on the daily panel (one row per participant and day), never on raw
readings, so a window partition holds at most one participant's days; a participant that
logs a third of all readings still has only as many rows as it has days.

Runs are found without a global counter: within a participant, ``date - row_number`` is
constant exactly across consecutive days, so it names the run; ``run_start`` (the run's
first date) is the public run key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.columns import bin_by_edges, day_of
from daypanel.presets import MIN_RUN_DAYS, MOOD_CLASS_EDGES, TARGET_VARIABLE, WINDOW_DAYS


def daily_target(readings: DataFrame, target: str = TARGET_VARIABLE, name: str = "average_mood") -> DataFrame:
    """Mean of a variable's non-null values per (id, date); days without one are absent."""
    return (
        readings.filter((F.col("variable") == F.lit(target)) & F.col("value").isNotNull())
        .select("id", day_of("time").alias("date"), "value")
        .groupBy("id", "date")
        .agg(F.avg("value").alias(name))
    )


def segment_runs(days: DataFrame, entity: str = "id", date: str = "date") -> DataFrame:
    """Add ``run_start``, ``day_index`` and ``run_length`` to rows unique per (entity, date).

    A new run starts at each day that does not directly follow the entity's previous day.
    """
    by_entity = Window.partitionBy(entity).orderBy(date)
    island = F.date_sub(F.col(date), F.row_number().over(by_entity).cast("int"))
    tagged = days.withColumn("_island", island)
    by_run = Window.partitionBy(entity, "_island")
    out = tagged.withColumn("run_start", F.min(date).over(by_run)).withColumn(
        "run_length", F.count(F.lit(1)).over(by_run).cast("int")
    )
    out = out.withColumn("day_index", (F.datediff(F.col(date), F.col("run_start")) + 1).cast("int"))
    return out.drop("_island")


def keep_long_runs(runs: DataFrame, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    return runs.filter(F.col("run_length") >= min_days)


def run_window(entity: str = "id") -> Window:
    return Window.partitionBy(entity, "run_start").orderBy("date")


def trailing_mean(c: str, days: int = WINDOW_DAYS, entity: str = "id") -> Column:
    """Mean of ``c`` over the ``days`` previous rows of the run; null unless all are non-null."""
    w = run_window(entity).rowsBetween(-days, -1)
    return F.when(F.count(F.col(c)).over(w) == days, F.avg(F.col(c)).over(w))


def rolling_mean(c: str, days: int, partition: Sequence[str], order: str = "date") -> Column:
    """Mean of ``c`` over this row and the ``days - 1`` previous rows; null on a short frame."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(days - 1), 0)
    return F.when(F.count(F.col(c)).over(w) == days, F.avg(F.col(c)).over(w))


def mood_runs(readings: DataFrame) -> DataFrame:
    """Mood days with their run: ``id, date, run_start, day_index, run_length`` (+ the mean)."""
    return segment_runs(daily_target(readings))


def long_run_days(readings: DataFrame, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    return keep_long_runs(mood_runs(readings), min_days)


def trailing_mood_forecast(readings: DataFrame, days: int = WINDOW_DAYS, min_days: int = MIN_RUN_DAYS,
                           edges: Sequence[float] = MOOD_CLASS_EDGES) -> DataFrame:
    """For each day preceded by ``days`` days of its long run: trailing mean, actual, class."""
    runs = long_run_days(readings, min_days)
    w = run_window().rowsBetween(-days, -1)
    return (
        runs.withColumn("last_5day_average_mood", F.avg("average_mood").over(w))
        .filter(F.col("day_index") > days)
        .select(
            "id",
            "date",
            "run_start",
            "last_5day_average_mood",
            "average_mood",
            bin_by_edges("average_mood", edges).alias("mood_class"),
        )
    )


def sliding_sequences(days: DataFrame, features: Sequence[str], length: int = WINDOW_DAYS,
                      entity: str = "id") -> DataFrame:
    """Every ``length`` consecutive feature rows of a run, with the following row's labels.

    One output row per day that has ``length`` earlier days in its run; ``sequence`` holds
    their feature vectors, oldest first. Nulls inside a vector are kept (arrays of arrays,
    since ``collect_list`` would drop null elements of a flat list).
    """
    w = run_window(entity).rowsBetween(-length, -1)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    return (
        days.withColumn("sequence", F.collect_list(vec).over(w))
        .filter(F.size("sequence") == length)
    )
