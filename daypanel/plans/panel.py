"""Jobs on the daily panel: build, cap, composite, complete days, reshape, scale, correlate, reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.operators import features as feat
from daypanel.operators.lags import lagged_correlations
from daypanel.operators.panel import cap_columns, combine_features, complete_days, daily_cells, panel_from_cells, unpivot_columns
from daypanel.operators.panel import daily_pivot_discovered as _discovered
from daypanel.operators.profile import boxplot_stats, histogram
from daypanel.plans.common import VALID_READINGS_SQL, panels, spec
from daypanel.presets import COMPOSITES, DISCOVERED_SUM_VARIABLES, DROPPED_TOTALS, IMPUTED_COLUMNS, TARGET_COLUMN
from daypanel.session import run_folder
from daypanel.sources import sinks
from daypanel.sources.tables import read_readings, read_specs

# The uncapped daily panel of the study's spec: four means (null when absent), fifteen sums (0).
UNCAPPED_PANEL_SQL = f"""
SELECT id, CAST(time AS DATE) AS date,
  avg(CASE WHEN variable = 'mood' THEN value END) AS average_mood,
  avg(CASE WHEN variable = 'circumplex.arousal' THEN value END) AS average_arousal,
  avg(CASE WHEN variable = 'circumplex.valence' THEN value END) AS average_valence,
  avg(CASE WHEN variable = 'activity' THEN value END) AS average_activity,
  coalesce(sum(CASE WHEN variable = 'screen' THEN value END), 0) AS total_screen,
  coalesce(sum(CASE WHEN variable = 'sms' THEN value END), 0) AS total_sms,
  coalesce(sum(CASE WHEN variable = 'call' THEN value END), 0) AS total_calls,
  coalesce(sum(CASE WHEN variable = 'appCat.builtin' THEN value END), 0) AS total_built_in,
  coalesce(sum(CASE WHEN variable = 'appCat.communication' THEN value END), 0) AS total_communication,
  coalesce(sum(CASE WHEN variable = 'appCat.entertainment' THEN value END), 0) AS total_entertainment,
  coalesce(sum(CASE WHEN variable = 'appCat.finance' THEN value END), 0) AS total_finance,
  coalesce(sum(CASE WHEN variable = 'appCat.game' THEN value END), 0) AS total_game,
  coalesce(sum(CASE WHEN variable = 'appCat.office' THEN value END), 0) AS total_office,
  coalesce(sum(CASE WHEN variable = 'appCat.other' THEN value END), 0) AS total_other,
  coalesce(sum(CASE WHEN variable = 'appCat.social' THEN value END), 0) AS total_social,
  coalesce(sum(CASE WHEN variable = 'appCat.travel' THEN value END), 0) AS total_travel,
  coalesce(sum(CASE WHEN variable = 'appCat.unknown' THEN value END), 0) AS total_unknown,
  coalesce(sum(CASE WHEN variable = 'appCat.utilities' THEN value END), 0) AS total_utilities,
  coalesce(sum(CASE WHEN variable = 'appCat.weather' THEN value END), 0) AS total_weather
FROM ({VALID_READINGS_SQL}) v
GROUP BY id, CAST(time AS DATE)
"""

# The capped panel: daily totals clipped at the spec's caps.
BUILD_DAILY_PANEL_SQL = f"""
SELECT id, date, average_mood, average_arousal, average_valence, average_activity,
  least(total_screen, 23000) AS total_screen, total_sms, total_calls,
  least(total_built_in, 15000) AS total_built_in, least(total_communication, 13000) AS total_communication,
  least(total_entertainment, 7000) AS total_entertainment, least(total_finance, 500) AS total_finance,
  least(total_game, 3500) AS total_game, least(total_office, 6000) AS total_office,
  least(total_other, 1800) AS total_other, least(total_social, 8000) AS total_social,
  least(total_travel, 2000) AS total_travel, least(total_unknown, 1000) AS total_unknown,
  least(total_utilities, 1400) AS total_utilities, least(total_weather, 130) AS total_weather
FROM ({UNCAPPED_PANEL_SQL}) u
"""

COMPLETE_PANEL_DAYS_SQL = f"""
SELECT * FROM ({BUILD_DAILY_PANEL_SQL}) p
WHERE average_mood IS NOT NULL AND average_arousal IS NOT NULL AND average_valence IS NOT NULL
  AND average_activity IS NOT NULL
"""

COMBINE_USAGE_FEATURES_SQL = f"""
SELECT id, date, average_mood, average_arousal, average_valence, average_activity, total_sms, total_calls, total_other,
  total_game + total_office AS attr1,
  total_travel + total_utilities AS attr2,
  total_screen + total_communication + total_entertainment AS attr3,
  total_finance + total_social + total_unknown + total_weather AS attr4
FROM ({BUILD_DAILY_PANEL_SQL}) p
"""

UNPIVOT_DAILY_PANEL_SQL = f"""
SELECT id, date, "column", value FROM (
  UNPIVOT ({BUILD_DAILY_PANEL_SQL}) ON COLUMNS(* EXCLUDE (id, date)) INTO NAME "column" VALUE value
) u
"""

DAILY_TOTAL_CAP_AUDIT_SQL = f"""
WITH u AS ({UNCAPPED_PANEL_SQL}),
l AS (UNPIVOT u ON COLUMNS(* EXCLUDE (id, date)) INTO NAME daily_column VALUE v)
SELECT s.daily_column, s.daily_cap AS cap, count(*) AS n_days,
       count(*) FILTER (WHERE l.v > s.daily_cap) AS n_above, max(l.v) AS max_before,
       count(*) FILTER (WHERE l.v > s.daily_cap) / count(*) AS share_above
FROM l JOIN variable_specs s ON s.daily_column = l.daily_column
WHERE s.daily_cap IS NOT NULL
GROUP BY s.daily_column, s.daily_cap
"""

MINMAX_SCALE_SQL = f"""
WITH c AS ({COMBINE_USAGE_FEATURES_SQL}),
s AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in [
    'average_mood', 'average_arousal', 'average_valence', 'average_activity', 'total_sms', 'total_calls',
    'total_other', 'attr1', 'attr2', 'attr3', 'attr4'])} FROM c)
SELECT id, date, {', '.join(f'CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}' for c in [
    'average_mood', 'average_arousal', 'average_valence', 'average_activity', 'total_sms', 'total_calls',
    'total_other', 'attr1', 'attr2', 'attr3', 'attr4'])}
FROM c, s
"""

DAILY_PIVOT_DISCOVERED_SQL = f"""
WITH v AS (SELECT id, CAST(time AS DATE) AS date, variable, value FROM ({VALID_READINGS_SQL}) x),
days AS (SELECT DISTINCT id, date FROM v WHERE variable = 'mood' AND value IS NOT NULL),
vars AS (SELECT DISTINCT variable FROM v),
agg AS (SELECT id, date, variable,
               CASE WHEN variable IN ('screen', 'call', 'sms', 'appCat.builtin', 'appCat.communication',
                 'appCat.entertainment', 'appCat.finance', 'appCat.game', 'appCat.office', 'appCat.other',
                 'appCat.social', 'appCat.travel', 'appCat.unknown', 'appCat.utilities', 'appCat.weather')
                    THEN sum(value) ELSE avg(value) END AS value
        FROM v GROUP BY id, date, variable)
SELECT d.id, d.date, vars.variable, coalesce(a.value, 0.0) AS value
FROM days d CROSS JOIN vars
LEFT JOIN agg a ON a.id = d.id AND a.date = d.date AND a.variable = vars.variable
"""

LAGGED_TARGET_FEATURES_SQL = f"""
SELECT *,
  max(average_mood) OVER (PARTITION BY id ORDER BY date
    RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mood_yesterday,
  avg(average_mood) OVER (PARTITION BY id ORDER BY date
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mood_last_week
FROM ({BUILD_DAILY_PANEL_SQL}) p
"""

PANEL_HISTOGRAMS_SQL = f"""
WITH v AS (UNPIVOT ({BUILD_DAILY_PANEL_SQL}) ON COLUMNS(* EXCLUDE (id, date)) INTO NAME "column" VALUE value),
r AS (SELECT "column", min(value) AS mn, max(value) AS mx FROM v GROUP BY ALL),
w AS (SELECT "column", CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             (CASE WHEN mn = mx THEN 1 ELSE mx - mn END) / 50 AS w FROM r),
c AS (SELECT "column", least(floor((value - lo) / w + 1e-9), 49) AS bin, count(*) AS n FROM v JOIN w USING ("column") GROUP BY ALL)
SELECT w."column", CAST(b AS INTEGER) AS bin, lo + b * w AS bin_start, lo + (b + 1) * w AS bin_end,
       coalesce(n, 0) AS count, daily_cap AS cap
FROM w CROSS JOIN range(50) t(b) LEFT JOIN c ON c."column" = w."column" AND c.bin = b
LEFT JOIN variable_specs s ON s.daily_column = w."column"
"""

PANEL_BOXPLOTS_SQL = f"""
WITH v AS (
  SELECT 'uncapped' AS stage, "column", value
  FROM (UNPIVOT ({UNCAPPED_PANEL_SQL}) ON COLUMNS(* EXCLUDE (id, date)) INTO NAME "column" VALUE value)
  UNION ALL
  SELECT 'capped', "column", value
  FROM (UNPIVOT ({BUILD_DAILY_PANEL_SQL}) ON COLUMNS(* EXCLUDE (id, date)) INTO NAME "column" VALUE value)),
q AS (SELECT stage, "column", count(*) AS n_days, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) - 1e-9 AS lo, q3 + 1.5 * (q3 - q1) + 1e-9 AS hi FROM q)
SELECT stage, "column", n_days, q1, median, q3, iqr, min(value) FILTER (WHERE value >= lo) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi) AS upper_whisker, count(*) FILTER (WHERE value < lo OR value > hi) AS n_outliers,
       daily_cap AS cap
FROM f JOIN v USING (stage, "column") LEFT JOIN variable_specs s ON s.daily_column = "column"
GROUP BY ALL
"""

# Differences below this are rounding, in histogram bins (as a share of their width) and box plots.
ROUNDING = 1e-9

PANEL_VALUE_COLUMNS = [
    "average_mood", "average_arousal", "average_valence", "average_activity",
    "total_screen", "total_sms", "total_calls", "total_built_in", "total_communication",
    "total_entertainment", "total_finance", "total_game", "total_office", "total_other",
    "total_social", "total_travel", "total_unknown", "total_utilities", "total_weather",
]

COMPOSITE_PANEL_COLUMNS = [
    "average_mood", "average_arousal", "average_valence", "average_activity",
    "total_sms", "total_calls", "total_other", "attr1", "attr2", "attr3", "attr4",
]


def _ordered(df: DataFrame, spec_columns: list[str]) -> DataFrame:
    return df.select("id", "date", *spec_columns)


def build_daily_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The capped daily panel; also writes the uncapped and capped panels and the drop count.

    The log is read once. Writes under ``out_dir`` (a new run folder by default): ``daily_cells``
    (counts and sums per participant, day and variable), ``uncapped_panel``,
    ``capped_panel`` (Parquet) and ``validity_drops`` (readings dropped per variable).
    """
    s = spec(spark, data_dir)
    out = out_dir or run_folder(spark, "build_daily_panel")
    sinks.write_table(daily_cells(read_readings(spark, data_dir)), f"{out}/daily_cells")
    cells = spark.read.parquet(f"{out}/daily_cells")
    sinks.write_table(_ordered(panel_from_cells(cells, s), s.columns), f"{out}/uncapped_panel")
    sinks.write_table(cap_columns(spark.read.parquet(f"{out}/uncapped_panel"), s.caps), f"{out}/capped_panel")
    drops = cells.groupBy("variable").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_dropped").alias("n_dropped"))
    sinks.write_table(drops, f"{out}/validity_drops")
    return spark.read.parquet(f"{out}/capped_panel")


def capped_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panels(spark, data_dir)
    return _ordered(p.capped, p.spec.columns)


def lagged_target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped panel with yesterday's mood and the mean of the seven calendar days before."""
    days = Window.partitionBy("id").orderBy(F.unix_date("date"))
    return capped_panel(spark, data_dir).select(
        "*",
        F.max("average_mood").over(days.rangeBetween(-1, -1)).alias("mood_yesterday"),
        F.avg("average_mood").over(days.rangeBetween(-7, -1)).alias("mood_last_week"),
    )


def complete_panel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped panel days having the target and every mean feature."""
    p = panels(spark, data_dir)
    return _ordered(complete_days(p.capped, [TARGET_COLUMN, *IMPUTED_COLUMNS]), p.spec.columns)


def composite_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panels(spark, data_dir)
    return combine_features(p.capped, COMPOSITES, DROPPED_TOTALS).select("id", "date", *COMPOSITE_PANEL_COLUMNS)


def combine_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped panel with app and screen totals replaced by four composite usage features.

    The composites are the study's fixed definition (``presets.COMPOSITES``), so the output
    columns do not depend on how a spec table happens to fill its optional composite column;
    ``operators.panel.combine_features`` takes any other grouping, e.g. ``PanelSpec.composites``.
    """
    return composite_panel(spark, data_dir)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The composite panel with every value column scaled to [0, 1] (constant columns to 0)."""
    return feat.minmax_scale(composite_panel(spark, data_dir), COMPOSITE_PANEL_COLUMNS)


def unpivot_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped panel in long form: one row per participant, day and non-null column."""
    p = panels(spark, data_dir)
    return unpivot_columns(p.capped, ["id", "date"], p.spec.columns, "column", "value")


def daily_total_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capped daily total: days above the cap and the largest total before capping."""
    p = panels(spark, data_dir)
    caps = p.spec.caps
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for c, cap in caps.items():
        aggs += [F.count(F.when(F.col(c) > F.lit(cap), 1)).alias(f"a_{c}"), F.max(c).alias(f"m_{c}")]
    s = p.uncapped.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("daily_column"), F.lit(cap).alias("cap"), F.col("n_days"),
                 F.col(f"a_{c}").alias("n_above"), F.col(f"m_{c}").alias("max_before"))
        for c, cap in caps.items()
    ]
    return s.select(F.inline(F.array(*rows))).withColumn("share_above", F.col("n_above") / F.col("n_days"))


def _with_caps(spark: SparkSession, data_dir: str, stats: DataFrame) -> DataFrame:
    caps = read_specs(spark, data_dir).select(F.col("daily_column").alias("column"), F.col("daily_cap").cast("double").alias("cap"))
    return stats.join(caps, "column", "left")


def panel_histograms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fifty-bin histogram of every column of the capped panel beside its cap, to judge the caps by."""
    path = f"{out_dir or run_folder(spark, 'panel_histograms')}/cells"
    sinks.write_table(unpivot_daily_panel(spark, data_dir).select("column", "value"), path)
    bins = histogram(spark.read.parquet(path), "column", "value", 50, slack=ROUNDING)
    return _with_caps(spark, data_dir, bins).select("column", "bin", "bin_start", "bin_end", "count", "cap")


def panel_boxplots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Box-plot statistics of every panel column before and after capping, beside its cap."""
    path = f"{out_dir or run_folder(spark, 'panel_boxplots')}/cells"
    p = panels(spark, data_dir)
    capped = {f"capped_{c}": F.col(c) for c in p.spec.columns}
    days = cap_columns(p.uncapped.withColumns(capped), {f"capped_{c}": cap for c, cap in p.spec.caps.items()})
    stages = {c: F.array(*(F.struct(F.lit(stage).alias("stage"), F.col(value).alias("value")) for stage, value in (
        ("uncapped", c), ("capped", f"capped_{c}")))) for c in p.spec.columns}
    both = unpivot_columns(days.select("id", "date", *(v.alias(c) for c, v in stages.items())), ["id", "date"], p.spec.columns)
    cells = both.select("column", F.inline("value")).filter(F.col("value").isNotNull())
    sinks.write_table(cells.select(F.struct("stage", "column").alias("series"), "value"), path)
    boxes = boxplot_stats(spark.read.parquet(path), "series", "value", slack=ROUNDING)
    return _with_caps(spark, data_dir, boxes.select("series.*", F.col("n_values").alias("n_days"), "*").drop("series", "n_values")).select(
        "stage", "column", "n_days", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers", "cap")


def daily_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered long-to-wide daily values (in long form) for days that have a mood reading."""
    valid = panels(spark, data_dir).valid
    return _discovered(valid, DISCOVERED_SUM_VARIABLES)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of every ordered pair of capped-panel columns, pairwise complete."""
    p = panels(spark, data_dir)
    return feat.spearman_pairs(p.capped, p.spec.columns)


def reload_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the capped panel as headed CSV with an index column, then read it back typed."""
    out = out_dir or run_folder(spark, "reload_feature_table")
    p = panels(spark, data_dir)
    path = f"{out}/capped_panel_csv"
    sinks.write_indexed_csv(_ordered(p.capped, p.spec.columns), path)
    types = {"id": "string", "date": "date"} | dict.fromkeys(p.spec.columns, "double")
    return sinks.read_feature_table(spark, path, types).select("id", "date", *p.spec.columns)


LAGGED_MOOD_CORRELATIONS_SQL = f"""
WITH days AS ({BUILD_DAILY_PANEL_SQL}),
cells AS (UNPIVOT days ON COLUMNS(* EXCLUDE (id, date)) INTO NAME daily_column VALUE v),
pairs AS (
  SELECT m.id, c.daily_column, l.lag, m.average_mood AS mood, c.v
  FROM days m, (SELECT CAST(unnest(range(6)) AS INTEGER) AS lag) l, cells c
  WHERE m.average_mood IS NOT NULL AND c.id = m.id AND c.date = m.date - l.lag
),
ranked AS (
  SELECT id, daily_column, lag,
    rank() OVER (PARTITION BY id, daily_column, lag ORDER BY mood) + (count(*) OVER (PARTITION BY id, daily_column, lag, mood) - 1) / 2 AS a,
    rank() OVER (PARTITION BY id, daily_column, lag ORDER BY v) + (count(*) OVER (PARTITION BY id, daily_column, lag, v) - 1) / 2 AS b
  FROM pairs
)
SELECT id, daily_column, lag, count(*) AS n_days,
  CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho
FROM ranked GROUP BY id, daily_column, lag
"""


def lagged_mood_correlations(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """For each participant, how every daily measure goes with their mood up to ``days`` days later."""
    p = panels(spark, data_dir)
    return lagged_correlations(p.capped, p.spec.columns, TARGET_COLUMN, range(days + 1))
