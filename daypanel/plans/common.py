"""Inputs shared by the jobs: the log, the spec and the panels derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daypanel.operators.panel import cap_columns, daily_features
from daypanel.operators.readings import drop_invalid_readings
from daypanel.presets import PanelSpec, spec_from_frame
from daypanel.sources.tables import read_readings, read_specs

# SQL building block for the expected-result queries: the log with NaN read as NULL.
CLEAN_READINGS_SQL = """
SELECT row_no, id, time, variable,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM readings
"""

# SQL building block: the validity rule (app durations must be above 0).
VALID_READINGS_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL}) c
WHERE NOT starts_with(variable, 'appCat') OR value > 0
"""


@dataclass
class Panels:
    spec: PanelSpec
    valid: DataFrame
    uncapped: DataFrame
    capped: DataFrame


def spec(spark: SparkSession, data_dir: str) -> PanelSpec:
    return spec_from_frame(read_specs(spark, data_dir))


def panels(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> Panels:
    """The valid readings and the uncapped and capped daily panels of ``readings``."""
    s = spec(spark, data_dir)
    log = read_readings(spark, data_dir) if readings is None else readings
    valid = drop_invalid_readings(log)
    uncapped = daily_features(valid, s)
    capped = cap_columns(uncapped, s.caps)
    return Panels(spec=s, valid=valid, uncapped=uncapped, capped=capped)
