"""Column expressions. Each helper returns a ``Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation."""

from labortide.functions.dates import month_start, month_spine_column, parse_date_lenient
from labortide.functions.numbers import (
    clean_numeric,
    compound_rate,
    format_percent,
    numeric_category,
    percent_change,
    round_half_even,
    weighted_score,
)
from labortide.functions.text import classify_first_match, keyword_flag, map_labels, split_names, trim_text

__all__ = [
    "classify_first_match",
    "clean_numeric",
    "compound_rate",
    "format_percent",
    "keyword_flag",
    "map_labels",
    "month_spine_column",
    "month_start",
    "numeric_category",
    "parse_date_lenient",
    "percent_change",
    "round_half_even",
    "split_names",
    "trim_text",
    "weighted_score",
]
