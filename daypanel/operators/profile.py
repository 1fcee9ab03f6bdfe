"""Profiling operators over a long log: summaries, histograms, box plots, audits and grids.

All statistics are grouped aggregates. Exact medians and quartiles use the distributed
ranking of ``ranks`` rather than a per-group buffer; the approximate forms use
``percentile_approx`` and ``approx_count_distinct`` with their error bounds stated.
Dense participant-by-date grids are built per participant from the (checked, short) list
of observed dates, so no cross join of two data-sized tables happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.columns import day_of, is_app_variable
from daypanel.operators.panel import dense_cells, value_list
from daypanel.operators.ranks import exact_quantiles, quantiles_of, value_counts_below
from daypanel.presets import LARGE_SECONDS, SMALL_SECONDS
from daypanel.session import checkpoint_dir


def dataset_summary(log: DataFrame) -> DataFrame:
    """Readings, exact distinct counts, and the first and last day, in one row.

    The log is read once, for its distinct (participant, day, variable); the counts come from those.
    """
    cells = log.groupBy("id", day_of("time").alias("day"), "variable").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    distinct = {"n_participants": ["id"], "n_days": ["day"], "n_participant_days": ["id", "day"], "n_variables": ["variable"]}
    for name, keys in distinct.items():
        counted = cells.select(*keys).dropna().distinct().agg(F.count(F.lit(1)).alias(name))
        totals = totals.unionByName(counted, allowMissingColumns=True)
    return totals.agg(*(F.max(c).alias(c) for c in ("n_readings", *distinct, "first_day", "last_day")))


def approx_dataset_summary(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``dataset_summary`` with HyperLogLog++ distinct counts (relative error about ``rsd``)."""
    day = day_of("time")
    return log.agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("id", rsd).alias("n_participants"),
        F.approx_count_distinct(day, rsd).alias("n_days"),
        F.approx_count_distinct(F.xxhash64("id", day), rsd).alias("n_participant_days"),
        F.approx_count_distinct("variable", rsd).alias("n_variables"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def variable_stats(log: DataFrame) -> DataFrame:
    """Per variable: rows, non-null values, nulls, min, max, mean, exact median, sample stddev."""
    base = log.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
    med = exact_quantiles(log.select("variable", "value"), ["variable"], "value", [0.5]).select(
        "variable", F.col("q_0").alias("median")
    )
    return base.join(med, "variable", "left").select(
        "variable", "n_rows", "n_values", (F.col("n_rows") - F.col("n_values")).alias("n_null"),
        "min", "max", "mean", "median", "stddev",
    )


def histogram(df: DataFrame, group: str, value: str, bins: int, slack: float = 0.0) -> DataFrame:
    """Equal-width histogram per group: ``bins`` bins from min to max, the last one closed.

    A constant group spans ``v - 0.5`` to ``v + 0.5``. Empty bins are included with 0. A value
    less than ``slack`` bin widths before a bin's start counts in that bin, against rounding.
    """
    vals = df.filter(F.col(value).isNotNull()).select(group, value)
    rng = vals.groupBy(group).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    rng = rng.select(
        group,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    b = F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w") + slack), F.lit(bins - 1)).cast("int")
    counts = vals.join(rng, group).groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(group, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [group, "bin"], "left").select(
        group, "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def boxplot_stats(df: DataFrame, group: str, value: str, whisker: float = 1.5, slack: float = 0.0) -> DataFrame:
    """Interpolated quartiles, whiskers at the furthest values within ``whisker`` IQRs, outliers.

    Values less than ``slack`` beyond a whisker's limit lie within it, against rounding.
    """
    checkpoint_dir(df.sparkSession)
    counts = value_counts_below(df.select(group, value), [group], value).checkpoint()
    q = quantiles_of(counts, [group], value, [0.25, 0.5, 0.75]).select(
        group, F.col("n").alias("n_values"), F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(group, (F.col("q1") - whisker * F.col("iqr") - slack).alias("_lo"),
                      (F.col("q3") + whisker * F.col("iqr") + slack).alias("_hi"))
    x = F.col(value)
    w = counts.join(fences, group).groupBy(group).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.sum(F.when((x < F.col("_lo")) | (x > F.col("_hi")), F.col("n_eq")).otherwise(0)).alias("n_outliers"),
    )
    return q.join(w, group).select(group, "n_values", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def approx_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 1000) -> DataFrame:
    """Quartiles from Spark's streaming quantile sketch: rank error at most n / ``accuracy``."""
    vals = df.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy(group).agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        group, "n_values", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def threshold_audit(log: DataFrame, small: float = SMALL_SECONDS, large: float = LARGE_SECONDS) -> DataFrame:
    """Per app variable: non-null total, negatives, values under ``small`` and over ``large``.

    Variables with nothing flagged are left out.
    """
    v = F.col("value")
    s = log.filter(is_app_variable("variable")).groupBy("variable").agg(
        F.count(v).alias("total_cnt"),
        F.count(F.when(v < 0, 1)).alias("n_neg"),
        F.count(F.when(v < F.lit(small), 1)).alias("n_small"),
        F.count(F.when(v > F.lit(large), 1)).alias("n_large"),
    )
    return finish_threshold_audit(s)


def finish_threshold_audit(counts: DataFrame) -> DataFrame:
    """Percentages and the filter of the audit, from its per-variable counts."""
    def pct(c: str):
        return F.try_divide(100.0 * F.col(c), F.col("total_cnt"))

    return counts.filter((F.col("n_neg") + F.col("n_small") + F.col("n_large")) > 0).select(
        "variable", "total_cnt", "n_neg", "n_small", "n_large",
        pct("n_neg").alias("neg_percentage"), pct("n_small").alias("small_percentage"),
        pct("n_large").alias("large_percentage"),
    )


def coverage_matrix(log: DataFrame) -> DataFrame:
    """Rows per (id, date, variable) over the full product of days and variables, 0 when absent."""
    cells = log.groupBy("id", day_of("time").alias("date"), "variable").agg(F.count(F.lit(1)).alias("n_readings"))
    return dense_cells(cells, value_list(log, "variable"), "variable", "n_readings", F.lit(0).cast("long"))


def dense_daily(daily: DataFrame, entities: DataFrame, dates: DataFrame, value: str, fill) -> DataFrame:
    """Every entity of ``entities`` by every date of ``dates``, with ``value`` or ``fill``.

    Each entity's observed days are gathered into a map (at most one entry per date)
    and read back along the date list, so the grid is built without a cross join.
    """
    per_entity = daily.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("date", value))).alias("_m"))
    grid = entities.select("id").distinct().join(per_entity, "id", "left").crossJoin(dates)
    return grid.select(
        "id",
        F.explode(F.transform("_values", lambda d: F.struct(
            d.alias("date"), F.coalesce(F.try_element_at(F.col("_m"), d).cast("double"), F.lit(fill)).alias(value)
        ))).alias("_c"),
    ).select("id", "_c.date", F.col(f"_c.{value}").alias(value))


def every_day(daily: DataFrame, value: str) -> DataFrame:
    """``daily`` rows (``id``, ``date``, ``value``) with zeros on all other dates that any participant has."""
    checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()  # one row a day, read for the values, the participants and the dates
    return dense_daily(daily, daily, value_list(daily.select("date"), "date"), value, 0.0)


def daily_record_counts(log: DataFrame, variable: str | None = None) -> DataFrame:
    """Readings, of one variable if named, per participant and date on which anyone has a reading."""
    chosen = F.lit(True) if variable is None else F.col("variable") == variable
    counts = log.groupBy("id", day_of("time").alias("date")).agg(F.count_if(chosen).cast("double").alias("n_readings"))
    return every_day(counts, "n_readings").withColumn("n_readings", F.col("n_readings").cast("long"))


def rolling_record_counts(log: DataFrame, days: int = 5) -> DataFrame:
    grid = daily_record_counts(log)
    w = Window.partitionBy("id").orderBy("date").rowsBetween(-(days - 1), 0)
    roll = F.when(F.count(F.lit(1)).over(w) == days, F.avg("n_readings").over(w))
    return grid.withColumn("rolling_mean_5", roll)


def participant_record_totals(log: DataFrame) -> DataFrame:
    """Per-day counts plus one total row per participant (date null), via ``rollup``."""
    r = log.rollup("id", day_of("time").alias("date")).agg(F.count(F.lit(1)).alias("n_readings"), F.grouping_id().alias("_g"))
    return r.filter(F.col("_g") < 3).select("id", "date", "n_readings")


def daily_usage_hours(log: DataFrame) -> DataFrame:
    apps = log.filter(is_app_variable("variable") & (F.col("value") > 0))
    hours = apps.groupBy("id", day_of("time").alias("date")).agg((F.sum("value") / 3600.0).alias("usage_hours"))
    return every_day(hours, "usage_hours")


def cooccurrence(log: DataFrame, base: str = "mood",
                 others: Sequence[Sequence[str]] = (("circumplex.arousal", "circumplex.valence"), ("activity",), ("screen",)),
                 names: Sequence[str] = ("share_arousal_valence", "share_activity", "share_screen")) -> DataFrame:
    """Among (id, date) having ``base``, the share also having every variable of each group."""
    wanted = {base, *[v for g in others for v in g]}
    flags = {v: F.max(F.when(F.col("variable") == F.lit(v), 1).otherwise(0)).alias(f"has_{i}") for i, v in enumerate(sorted(wanted))}
    idx = {v: f"has_{i}" for i, v in enumerate(sorted(wanted))}
    days = log.filter(F.col("variable").isin(sorted(wanted))).groupBy("id", day_of("time").alias("date")).agg(*flags.values())
    b = F.col(idx[base]) == 1
    aggs = [F.count(F.when(b, 1)).alias("n_mood_days")]
    for name, group in zip(names, others):
        cond = b
        for v in group:
            cond = cond & (F.col(idx[v]) == 1)
        aggs.append(F.count(F.when(cond, 1)).alias(f"_{name}"))
    s = days.agg(*aggs)
    return s.select(
        F.col("n_mood_days").cast("long"),
        *[F.try_divide(F.col(f"_{n}").cast("double"), F.col("n_mood_days")).alias(n) for n in names],
    )


def duplicate_groups(log: DataFrame, keys: Sequence[str] = ("id", "time", "variable")) -> DataFrame:
    """Groups of readings sharing ``keys`` (more than one row), described; nothing removed."""
    v = F.col("value")
    g = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(v).alias("n_distinct_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count(v).alias("_n_values"),
    ).filter(F.col("n_rows") > 1)
    identical = ((F.col("_n_values") == 0)) | ((F.col("_n_values") == F.col("n_rows")) & (F.col("n_distinct_values") == 1))
    return g.select(*keys, "n_rows", "n_distinct_values", "min_value", "max_value", identical.alias("identical"))


def missing_periods(log: DataFrame, variable: str) -> DataFrame:
    """Longest stretches of calendar days, within each participant's span, without a value of ``variable``."""
    answered = F.count(F.when(F.col("variable") == variable, F.col("value"))) > 0
    days = log.groupBy("id", day_of("time").alias("date")).agg(F.count(F.lit(1)).alias("n"), answered.alias("answered"))
    person = Window.partitionBy("id")
    until = F.coalesce(F.date_sub(F.lead("date").over(person.orderBy("date")), 1), F.col("date"))
    spans = days.select("*", until.alias("until"), F.min("date").over(person).alias("lo"), F.max("date").over(person).alias("hi"))
    # Each day with data also stands for the days without any that follow it.
    calendar = spans.select("*", F.explode(F.sequence("date", "until")).alias("day")).where("not answered or day > date")
    island = F.date_sub("day", F.row_number().over(person.orderBy("day")))
    periods = calendar.withColumn("island", island).groupBy("id", "lo", "hi", "island").agg(
        F.min("day").alias("period_start"),
        F.max("day").alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count_if(F.expr("day = date")).cast("int").alias("n_data_days"),
        F.sum(F.expr("if(day = date, n, 0L)")).alias("n_readings"),
    )
    first, last = F.expr("period_start = lo"), F.expr("period_end = hi")
    position = F.when(first & last, "whole").when(first, "leading").when(last, "trailing").otherwise("inner")
    return periods.select("id", "period_start", "period_end", "n_days", "n_data_days", "n_readings", position.alias("position"))


def error_sources(log: DataFrame, longest: float = 10_800.0) -> DataFrame:
    """App durations that are missing, not positive or over ``longest`` seconds, per participant, variable and date."""
    value = F.col("value")
    bad = F.col("variable").startswith("appCat") & (value.isNull() | (value <= 0) | (value > longest))
    cells = log.groupBy("id", "variable", day_of("time").alias("date")).agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("e"))
    members = {"participant": F.col("id"), "variable": F.col("variable"), "date": F.col("date").cast("string")}
    pairs = F.array(*(F.struct(F.lit(d).alias("dimension"), m.alias("member")) for d, m in members.items()))
    named = cells.select("variable", "n", "e", F.explode(pairs).alias("of"))
    per_variable = named.groupBy("of", "variable").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    return per_variable.groupBy("of.dimension", "of.member").agg(
        F.sum("n").alias("n_readings"),
        F.sum("e").alias("n_errors"),
        (100.0 * F.sum("e") / F.sum("n")).alias("pct_errors"),
        F.count(F.lit(1)).alias("n_variables"),
        F.count_if(F.col("e") > 0).alias("n_error_variables"),
    )
