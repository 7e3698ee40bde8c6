"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from railyard.functions.columns import (
    file_date,
    format_time,
    in_window,
    is_strict_bool,
    or_default,
    planned_time,
    compared_actual,
    seconds_late,
    simple_upper,
    strict_bool,
    time_of_day,
    trim_unicode,
)

__all__ = [
    "file_date",
    "format_time",
    "in_window",
    "is_strict_bool",
    "or_default",
    "planned_time",
    "compared_actual",
    "seconds_late",
    "simple_upper",
    "strict_bool",
    "time_of_day",
    "trim_unicode",
]
