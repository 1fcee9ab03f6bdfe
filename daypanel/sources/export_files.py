"""Parsing delivered CSV export files, line by line, with native expressions.

An export file has a header ``"","id","time","variable","value"`` and one reading per line;
the first field is a row number. Lines arrive as text rows ``(file_name, line_no, line)``.
Each line is cleaned (byte-order mark, trailing carriage returns), split as CSV with
double-quote quoting by one regular expression, and validated field by field; invalid
lines are kept aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field after a comma: a double-quoted field ("" escapes a quote) followed by the next
# comma or the end, or else any run of non-comma characters. Possessive quantifiers keep the
# matcher from recursing, so a field may be of any length.
FIELD_PATTERN = r',(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+(?=,|$)|[^,]*+)'

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
NULL_VALUES = ["", "NA", "NaN"]

PARSED_COLUMNS = ["row_no", "id", "time", "variable", "value", "file_name", "line_no"]


WHITESPACE = " \t\n\r\f\u000b"


def _trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its parsed fields, a validity flag and a reason.

    Output: ``file_name, line_no, line, row_no, id, time, variable, value, reason`` where
    ``reason`` is null for a valid line.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r+$", "")
    step = lines.select("file_name", "line_no", "line", clean.alias("_text"))
    step = step.filter(_trim_ws(F.col("_text")) != "")
    # The split runs once per line: exploding a one-element array makes it a generator
    # output, so later filters on the fields are not pushed below it and re-evaluated.
    step = step.select(
        "file_name", "line_no", "line",
        F.explode(F.array(F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), 1))).alias("_fields"),
    )
    for i in range(1, 6):
        step = step.withColumn(f"_raw{i}", _trim_ws(F.try_element_at(F.col("_fields"), F.lit(i))))
    cols = {}
    for i in range(1, 6):
        raw = F.col(f"_raw{i}")
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
        inner = F.expr(f"substring(_raw{i}, 2, length(_raw{i}) - 2)")
        cols[f"_f{i}"] = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)
        # A field that opens a quote without closing it (or quotes inside an unquoted field) is malformed.
        cols[f"_bad{i}"] = (~quoted) & F.coalesce(raw.contains('"'), F.lit(False))
    step = step.withColumns(cols)
    # Header lines have 'id' as second field; they are not readings and not errors.
    step = step.filter(~F.coalesce(F.col("_f2") == "id", F.lit(False)))
    n_fields = F.size("_fields")
    value_text = F.col("_f5")
    is_null_value = value_text.isin(NULL_VALUES)
    time_text = F.col("_f3")
    parsed_time = F.expr("try_cast(replace(_f3, 'T', ' ') AS timestamp_ntz)")
    row_no = F.expr("try_cast(_f1 AS bigint)")
    reason = (
        F.when(n_fields != 5, F.lit("field_count"))
        .when(F.col("_bad1") | F.col("_bad2") | F.col("_bad3") | F.col("_bad4") | F.col("_bad5"), F.lit("quoting"))
        .when(~F.col("_f1").rlike(INTEGER_PATTERN) | row_no.isNull(), F.lit("row_no"))
        .when(F.col("_f2") == "", F.lit("empty_id"))
        .when(~time_text.rlike(TIME_PATTERN) | parsed_time.isNull(), F.lit("time"))
        .when(F.col("_f4") == "", F.lit("empty_variable"))
        .when(~is_null_value & ~value_text.rlike(NUMBER_PATTERN), F.lit("value"))
    )
    value = F.when(is_null_value, F.lit(None).cast("double")).otherwise(F.expr("try_cast(_f5 AS double)"))
    return step.select(
        "file_name", "line_no", "line",
        row_no.alias("row_no"),
        F.col("_f2").alias("id"),
        parsed_time.alias("time"),
        F.col("_f4").alias("variable"),
        value.alias("value"),
        reason.alias("reason"),
    )


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid readings, quarantined lines) from ``parse_lines`` output."""
    valid = parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return valid, bad


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a re-sent file repeats its lines identically.

    Copies are whole-row duplicates, so a hash aggregate on all three columns removes them.
    """
    return lines.select("file_name", "line_no", "line").distinct()
