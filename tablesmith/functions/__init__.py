"""Column expressions shared by the operators."""

from tablesmith.functions.columns import col_of, columns_of_kind, is_numeric_type, is_text_type, quote
from tablesmith.functions.numbers import pct, share, round_half_up
from tablesmith.functions.text import (
    as_text, decimal_text_value, is_plain_decimal, is_decimal_number, strict_iso_date, trim_spaces,
)

__all__ = [
    "as_text", "col_of", "columns_of_kind", "decimal_text_value", "is_decimal_number",
    "is_numeric_type", "is_plain_decimal", "is_text_type", "pct", "quote", "round_half_up",
    "share", "strict_iso_date", "trim_spaces",
]
