"""Daily panel operators: long readings to one row per (id, date), caps, composites, reshapes.

The panel aggregate is a single ``groupBy(id, date).agg(...)`` with one conditional
aggregate per declared variable, so Spark does a map-side partial aggregation and one
shuffle on (id, date); a participant holding a large share of the log spreads over its
days, and the partial aggregates sent through the shuffle are one row per task and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions.columns import day_of, is_valid_reading
from daypanel.presets import PanelSpec


def _daily_aggregates(spec: PanelSpec) -> list[Column]:
    aggs = []
    for r in spec.rows:
        picked = F.when(F.col("variable") == F.lit(r.variable), F.col("value"))
        if r.aggregate == "mean":
            aggs.append(F.avg(picked).alias(r.daily_column))
        else:
            aggs.append(F.coalesce(F.sum(picked), F.lit(0.0)).alias(r.daily_column))
    return aggs


def daily_features(valid_readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Long to wide by the declared spec: one row per (id, date) having any reading.

    Means are null when a day has no value of that variable; sums are 0. Readings of
    variables outside the spec still make their day appear.
    """
    return (
        valid_readings.select("id", day_of("time").alias("date"), "variable", "value")
        .groupBy("id", "date")
        .agg(*_daily_aggregates(spec))
    )


def daily_cells(readings: DataFrame) -> DataFrame:
    """One row per (id, date, variable): its readings, how many are invalid, and count and sum of the valid values.

    From it follow the panel and the share of invalid readings, without another look at the log.
    """
    valid = is_valid_reading("variable", "value")
    value = F.when(valid, F.col("value"))
    return readings.groupBy("id", day_of("time").alias("date"), "variable").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~valid).alias("n_dropped"),
        F.count(value).alias("n_values"),
        F.sum(value).alias("total"),
    )


def panel_from_cells(cells: DataFrame, spec: PanelSpec) -> DataFrame:
    """``daily_features`` of the valid readings behind ``cells``."""
    columns = []
    for r in spec.rows:
        own = F.col("variable") == F.lit(r.variable)
        total = F.sum(F.when(own, F.col("total")))
        mean = total / F.sum(F.when(own & (F.col("n_values") > 0), F.col("n_values")))
        columns.append((mean if r.aggregate == "mean" else F.coalesce(total, F.lit(0.0))).alias(r.daily_column))
    return cells.where("n_rows > n_dropped").groupBy("id", "date").agg(*columns)


def cap_columns(panel: DataFrame, caps: dict[str, float]) -> DataFrame:
    """Upper-clip columns at fixed caps; nulls stay null (``least`` would turn them into the cap)."""
    return panel.withColumns(
        {c: F.when(F.col(c) > F.lit(cap), F.lit(cap)).otherwise(F.col(c)) for c, cap in caps.items()}
    )


def complete_days(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    return panel.na.drop(how="any", subset=list(columns))


def combine_features(panel: DataFrame, composites: dict[str, list[str]], drop: Sequence[str] = ()) -> DataFrame:
    """Sum column groups into composites (nulls count as 0) and drop the sources and ``drop``."""
    out = panel.withColumns(
        {name: sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0)) for name, cols in composites.items()}
    )
    sources = [c for cols in composites.values() for c in cols]
    return out.drop(*sources, *drop)


def unpivot_columns(panel: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    name_column: str = "column", value_column: str = "value", keep_nulls: bool = False) -> DataFrame:
    """Wide back to long: one row per key and column (non-null values only unless asked)."""
    long = panel.unpivot(list(keys), list(columns), name_column, value_column)
    return long if keep_nulls else long.filter(F.col(value_column).isNotNull())


def value_list(df: DataFrame, column: str) -> DataFrame:
    """One row with ``_values``: the distinct non-null values of a column, sorted."""
    return df.select(column).distinct().agg(F.array_sort(F.collect_list(column)).alias("_values"))


def dense_cells(cells: DataFrame, values: DataFrame, name: str, value: str, missing: Column) -> DataFrame:
    """Per day of ``cells`` (id, date, name, value), a row for every listed name, ``missing`` where absent.

    A day's cells are gathered into a map and read along the list, which sits in a one-row table:
    neither the number of names nor their length enters the plan.
    """
    days = cells.groupBy("id", "date").agg(F.map_from_entries(F.collect_list(F.struct(name, value))).alias("_m"))
    cell = F.transform(
        "_values", lambda v: F.struct(v.alias(name), F.coalesce(F.try_element_at(F.col("_m"), v), missing).alias(value))
    )
    return days.crossJoin(values).select("id", "date", F.inline(cell))


def daily_pivot_discovered(valid_readings: DataFrame, sum_variables: Sequence[str], target: str = "mood") -> DataFrame:
    """Long-to-wide by discovery, returned in long form: listed variables summed, others averaged.

    Kept days are those with a non-null ``target`` value. Every variable seen anywhere in the
    input gets a row for every kept day, 0 when the day has no value.
    """
    day = valid_readings.select("id", day_of("time").alias("date"), "variable", "value")
    total = F.when(F.col("variable").isin(list(sum_variables)), F.sum("value")).otherwise(F.avg("value"))
    cells = day.groupBy("id", "date", "variable").agg(total.alias("value"))
    kept = cells.filter((F.col("variable") == target) & F.col("value").isNotNull()).select("id", "date")
    values = value_list(valid_readings, "variable")
    return dense_cells(cells.join(kept, ["id", "date"], "left_semi"), values, "variable", "value", F.lit(0.0))
