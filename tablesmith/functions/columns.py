"""Column lookup by name and by type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks stay literal."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return F.col(quote(name))


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer, decimal and floating types; booleans and text are not numeric."""
    return isinstance(dtype, T.NumericType)


def is_text_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_comparable(dtype: T.DataType) -> bool:
    """Whether values of a type can be grouped and ordered; maps and variants can't."""
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return is_comparable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(is_comparable(f.dataType) for f in dtype.fields)
    return True


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the columns of a kind, in schema order.

    ``kind`` is ``all``, ``numeric`` (integer, decimal and floating columns) or
    ``text`` (string columns). Text that looks numeric stays text.
    """
    kind = kind.lower()
    if kind == "all":
        return list(df.columns)
    if kind == "numeric":
        return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    if kind == "text":
        return [f.name for f in df.schema.fields if is_text_type(f.dataType)]
    raise ValueError(f"unknown column kind {kind!r}; expected all, numeric or text")


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Project the columns of one kind (see ``columns_of_kind``), values unchanged."""
    return df.select(*[col_of(c) for c in columns_of_kind(df, kind)])


def require_columns(df: DataFrame, names) -> None:
    """Raise ``ValueError`` naming any column that the frame lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal with exactly the wall-clock time of a naive
    ``datetime``, whatever the Python or session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
