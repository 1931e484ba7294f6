"""Column expressions shared by the operators: parsing, labels and calendar text."""

from basketry.functions.parsing import (
    MISSING_TOKENS,
    blank_missing,
    normalize_label,
    parse_date,
    parse_decimal,
    parse_timestamp,
    strip_ws,
)
from basketry.functions.calendar import month_label, week_label
from basketry.functions.text import title_words

__all__ = [
    "MISSING_TOKENS",
    "blank_missing",
    "normalize_label",
    "parse_date",
    "parse_decimal",
    "parse_timestamp",
    "strip_ws",
    "month_label",
    "week_label",
    "title_words",
]
