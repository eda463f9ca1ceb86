"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from tillroll.functions.dates import (
    DATE_PATTERNS,
    date_pattern,
    has_time_part,
    standardize_date,
    strip_time,
    trim_space,
)
from tillroll.functions.numbers import abs_quantity, coerce_price, is_negative, to_decimal

__all__ = [
    "DATE_PATTERNS",
    "abs_quantity",
    "coerce_price",
    "date_pattern",
    "has_time_part",
    "is_negative",
    "standardize_date",
    "strip_time",
    "to_decimal",
    "trim_space",
]
