"""Column expressions shared by the operators. All are native Spark expressions."""

from daypanel.functions.columns import (
    bin_by_edges,
    clock_code,
    day_of,
    is_app_variable,
    is_valid_reading,
    nan_to_null,
    round_half_even_label,
)

__all__ = [
    "bin_by_edges",
    "clock_code",
    "day_of",
    "is_app_variable",
    "is_valid_reading",
    "nan_to_null",
    "round_half_even_label",
]
