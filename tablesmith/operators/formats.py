"""Which notations the values of text columns use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.columns import col_of
from tablesmith.functions.numbers import pct


def text_format(text: Column) -> Column:
    """The text with every run of letters as one ``A`` and every digit as ``9``; all else stays."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "A"), "[0-9]", "9")


def text_formats(tables: dict[str, DataFrame]) -> DataFrame:
    """How often does each format occur in each text column of ``tables`` (name to table)?

    Returns ``table_name``, ``column_name``, ``format``, ``row_count``, ``percentage`` of the
    column's non-null values and ``example``, the smallest value with that format. Each table
    is read once; a column without values has no row.
    """
    counted = []
    for name, table in tables.items():
        texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
        if texts:
            values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col_of(c).alias("value")) for c in texts]))
            counted.append(table.select(values.alias("v")).where(F.col("v.value").isNotNull())
                           .groupBy(F.lit(name).alias("table_name"), "v.column_name", text_format(F.col("v.value")).alias("format"))
                           .agg(F.count("*").alias("row_count"), F.min("v.value").alias("example")))
    if not counted:
        raise ValueError("no table has a text column")
    formats = reduce(DataFrame.unionByName, counted).checkpoint()
    # One row for each column of the tables.
    totals = formats.groupBy("table_name", "column_name").agg(F.sum("row_count").alias("values"))
    return (formats.join(totals, ["table_name", "column_name"])
            .select("table_name", "column_name", "format", "row_count", pct(F.col("row_count"), F.col("values")).alias("percentage"), "example"))
