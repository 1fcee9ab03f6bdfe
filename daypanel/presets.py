"""Constants of the mood study and the declared daily-panel spec.

The spec itself is data (the ``variable_specs`` table); this module holds the few values
the study fixes in its method: the class edges of daily mood, the app-category prefix,
the duration thresholds, the window length and the minimum run length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Edges of the five ordered mood classes: class k holds (edge k, edge k+1], class 1 also 3.0.
MOOD_CLASS_EDGES = [3.0, 6.45, 6.9, 7.1, 7.59, 9.333333333333334]

# Variable-name prefix of app-usage durations (case-sensitive).
APP_PREFIX = "appCat"

# Duration thresholds in seconds: under one second is "small", over three hours "large".
SMALL_SECONDS = 1.0
LARGE_SECONDS = 10800.0

# Days in a trailing window, and the shortest run of consecutive mood days used for training.
WINDOW_DAYS = 5
MIN_RUN_DAYS = 6

# The target variable and its daily column.
TARGET_VARIABLE = "mood"
TARGET_COLUMN = "average_mood"

# The three questionnaire/activity means that can be missing on a day, and are imputed.
IMPUTED_COLUMNS = ["average_arousal", "average_valence", "average_activity"]

# The ten training features, in the order the sequences use.
TRAINING_FEATURES = [
    "average_arousal",
    "average_valence",
    "average_activity",
    "total_sms",
    "total_calls",
    "total_other",
    "attr1",
    "attr2",
    "attr3",
    "attr4",
]

# The study's four composite usage features (sums of capped daily totals) and the dropped total.
COMPOSITES = {
    "attr1": ["total_game", "total_office"],
    "attr2": ["total_travel", "total_utilities"],
    "attr3": ["total_communication", "total_screen", "total_entertainment"],
    "attr4": ["total_finance", "total_weather", "total_social", "total_unknown"],
}
DROPPED_TOTALS = ["total_built_in"]

# Variables summed per day by the discovered pivot; every other observed variable is averaged.
DISCOVERED_SUM_VARIABLES = [
    "screen",
    "call",
    "sms",
    "appCat.builtin",
    "appCat.communication",
    "appCat.entertainment",
    "appCat.finance",
    "appCat.game",
    "appCat.office",
    "appCat.other",
    "appCat.social",
    "appCat.travel",
    "appCat.unknown",
    "appCat.utilities",
    "appCat.weather",
]


@dataclass(frozen=True)
class SpecRow:
    variable: str
    daily_column: str
    aggregate: str
    daily_cap: float | None
    composite: str | None


@dataclass(frozen=True)
class PanelSpec:
    """The declared daily panel: one output column per declared variable."""

    rows: tuple[SpecRow, ...]

    @property
    def columns(self) -> list[str]:
        return [r.daily_column for r in self.rows]

    @property
    def caps(self) -> dict[str, float]:
        return {r.daily_column: r.daily_cap for r in self.rows if r.daily_cap is not None}

    @property
    def composites(self) -> dict[str, list[str]]:
        """Composite name -> source columns, for composites ``attr*``, in spec order."""
        out: dict[str, list[str]] = {}
        for r in self.rows:
            if r.composite and r.composite.startswith("attr"):
                out.setdefault(r.composite, []).append(r.daily_column)
        return dict(sorted(out.items()))

    @property
    def dropped(self) -> list[str]:
        return [r.daily_column for r in self.rows if r.composite == "dropped"]

    @property
    def value_columns_without_target(self) -> list[str]:
        return [c for c in self.columns if c != TARGET_COLUMN]


def spec_from_frame(specs: DataFrame) -> PanelSpec:
    """Read a ``variable_specs`` table into a spec: each of its rows becomes a column of the panel."""
    rows = specs.select("variable", "daily_column", "aggregate", "daily_cap", "composite").collect()
    parsed = []
    for r in rows:
        agg = r["aggregate"].strip().lower()
        if agg not in ("mean", "sum"):
            raise ValueError(f"unknown aggregate {r['aggregate']!r} for {r['variable']!r}")
        parsed.append(
            SpecRow(
                variable=r["variable"],
                daily_column=r["daily_column"],
                aggregate=agg,
                daily_cap=None if r["daily_cap"] is None else float(r["daily_cap"]),
                composite=r["composite"],
            )
        )
    # The table has no order of its own; keep the declared panel order: means first, then sums,
    # each in the study's listing order where known, otherwise by name.
    order = {name: i for i, name in enumerate(PANEL_COLUMN_ORDER)}
    parsed.sort(key=lambda s: (order.get(s.daily_column, len(order)), s.daily_column))
    return PanelSpec(tuple(parsed))


# Column order of the study's daily panel (four means, then fifteen totals).
PANEL_COLUMN_ORDER = [
    "average_mood",
    "average_arousal",
    "average_valence",
    "average_activity",
    "total_screen",
    "total_sms",
    "total_calls",
    "total_built_in",
    "total_communication",
    "total_entertainment",
    "total_finance",
    "total_game",
    "total_office",
    "total_other",
    "total_social",
    "total_travel",
    "total_unknown",
    "total_utilities",
    "total_weather",
]
