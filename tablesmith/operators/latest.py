"""The greatest row of each group.

Latest version per key, current profile per column, final snapshot per run and
smallest id per email all pick one whole row per group by an ordering. This is
done with one grouped ``max`` (or ``min``) over a struct that starts with the
ordering values and carries the other columns: Spark aggregates it with
partial aggregation on every executor before the shuffle, so a group holding a
third of all rows is reduced locally rather than sent to one task, and ties on
the ordering are broken on the row's own values (column by column, NULL
lowest), which makes the result deterministic and the fold idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.columns import col_of


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def greatest_per_group(df: DataFrame, keys: list[str], order: list[Column], least: bool = False) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` values
    (the smallest with ``least``), ties broken on the remaining columns in
    schema order. The input's columns and their order are kept."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    if all(_orderable(df.schema[c].dataType) for c in rest):
        packed = F.struct(*order_fields, *[col_of(c).alias(f"__v{j}") for j, c in enumerate(rest)])
        pick = F.min(packed) if least else F.max(packed)
    else:
        values = F.struct(*[col_of(c).alias(f"__v{j}") for j, c in enumerate(rest)])
        ordering = F.struct(*order_fields)
        pick = F.min_by(values, ordering) if least else F.max_by(values, ordering)
    return _unpacked(df, keys, rest, pick)


def any_per_group(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys``, any of its group. The input's columns and their order are kept.

    The other columns travel as one struct: an aggregate that keeps each of them by itself, as ``dropDuplicates``
    does, copies them one by one for every row.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    return _unpacked(df, keys, rest, F.first(F.struct(*[col_of(c).alias(f"__v{j}") for j, c in enumerate(rest)])))


def _unpacked(df: DataFrame, keys: list[str], rest: list[str], pick: Column) -> DataFrame:
    """The row that ``pick`` takes from each group, with the columns of ``df``."""
    grouped = df.groupBy(*[col_of(k) for k in keys]).agg(pick.alias("__r"))
    return grouped.select(*[col_of(c) if c in keys else F.col("__r")[f"__v{rest.index(c)}"].alias(c)
                            for c in df.columns])
