"""Native column expressions used throughout the library.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daypanel.presets import APP_PREFIX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL (Spark orders NaN above every number, which would pass ``> 0``)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_app_variable(variable: str | Column = "variable", prefix: str = APP_PREFIX) -> Column:
    """True for app-usage durations: the name starts with the prefix, case-sensitive."""
    return _col(variable).startswith(prefix)


def is_valid_reading(variable: str | Column = "variable", value: str | Column = "value",
                     prefix: str = APP_PREFIX, min_value: float = 0.0) -> Column:
    """Validity rule: an app duration must be above ``min_value``; anything else is kept.

    ``value`` must already have NaN turned to null; a null duration is not valid.
    """
    v = _col(value)
    return (~is_app_variable(variable, prefix)) | (v.isNotNull() & (v > F.lit(min_value)))


def day_of(ts: str | Column = "time") -> Column:
    """Calendar date of a wall-clock timestamp (no time-zone shift for timestamp_ntz)."""
    return F.to_date(_col(ts))


def bin_by_edges(x: str | Column, edges: Sequence[float]) -> Column:
    """Ordered class 1..len(edges)-1: class k holds (edge k, edge k+1], class 1 also edge 1.

    Values outside [edges[0], edges[-1]] and nulls give null. (``Bucketizer`` is
    left-closed, which would move a value on an inner edge into the upper class.)
    """
    x = _col(x)
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    expr = expr.when(x == F.lit(float(edges[0])), F.lit(1))
    for k in range(1, len(edges)):
        expr = expr.when((x > F.lit(float(edges[k - 1]))) & (x <= F.lit(float(edges[k]))), F.lit(k))
    return expr.otherwise(F.lit(None).cast("int"))


def bin_by_edge_array(x: str | Column, edges: Column) -> Column:
    """``bin_by_edges`` against an array column of ascending edges (computed at run time).

    Class 1 holds the lowest edge itself; class k holds (edges[k-1], edges[k]] (1-based);
    outside the edges gives null.
    """
    x = _col(x)
    n = F.size(edges)
    # Number of edges strictly below x gives the class of x when x is inside the edges.
    below = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(e < x, 1).otherwise(0))
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when((x < F.element_at(edges, 1)) | (x > F.element_at(edges, n)), F.lit(None).cast("int"))
        .when(x == F.element_at(edges, 1), F.lit(1))
        .otherwise(below.cast("int"))
    )


def round_half_even_label(x: str | Column, step: float = 0.5) -> Column:
    """Round to the nearest ``step`` with exact halves to even, as text with the step's decimals, at least one."""
    x = _col(x)
    scale = 1.0 / step
    rounded = F.bround(x * F.lit(scale), 0) / F.lit(scale)
    return F.format_string(f"%.{max(1, len(f'{step:f}'.rstrip('0').partition('.')[2]))}f", rounded)


def clock_code(ts: str | Column) -> Column:
    """Clock time coded as ``hour * 100 + minute`` (seconds dropped)."""
    ts = _col(ts)
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")
