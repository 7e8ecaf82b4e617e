"""Text forms of values and strict parsers for numbers and dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with an optional exponent, as accepted when averaging numeric text.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A zero-padded year-month-day date with nothing around it.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(c)


def is_plain_decimal(text: Column) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number."""
    return trim_spaces(text).rlike(PLAIN_DECIMAL)


def is_decimal_number(text: Column) -> Column:
    """True when the text, trimmed of spaces, is a decimal number, exponent allowed."""
    return trim_spaces(text).rlike(DECIMAL_NUMBER)


def decimal_text_value(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse text as ``DECIMAL(precision, scale)``; NULL unless it is a plain decimal
    number that fits after rounding half up to ``scale`` places."""
    target = f"decimal({precision},{scale})"
    return F.when(is_plain_decimal(text), trim_spaces(text).try_cast(target)).otherwise(
        F.lit(None).cast(target))


# Follows a text in a list; whatever ends the list early leaves it out.
_JSON_END = "end of text"


def strict_json(text: Column) -> Column:
    """Parse JSON text as a variant; NULL where it is not one valid JSON value.

    Spark's parser stops after the first value; parsed as the first item of a list,
    a text with anything after its value is told apart.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_JSON_END}"]')))
    whole = (F.try_variant_get(listed, "$[1]", "string") == _JSON_END) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_parse_json(text))


def strict_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; NULL unless zero-padded, unpadded by spaces and a
    real calendar date (so 2025-02-30 and 2025-3-4 give NULL)."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """The text form of a value as profiles store it.

    Integers in plain digits, decimals with their scale, dates as yyyy-MM-dd,
    timestamps as yyyy-MM-dd HH:mm:ss with a fraction only when non-zero, nested
    values as JSON. NULL stays NULL.
    """
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    return c.cast("string")
