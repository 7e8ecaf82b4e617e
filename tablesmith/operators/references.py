"""Columns that may refer to key columns of other tables.

The values of all columns are grouped once, with the rows that hold each. That shows the key
columns. Values of these and of the columns that may refer to them are then brought together, so the tables
need no join for every pair of columns. Columns go by their number until the end, as every value carries it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import col_of, is_comparable
from tablesmith.functions.numbers import pct


def comparable_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Table, name and type of each column whose values can be compared."""
    return [(table, f.name, f.dataType.simpleString()) for table, df in tables.items() for f in df.schema.fields if is_comparable(f.dataType)]


def column_values(tables: dict[str, DataFrame], columns: list[tuple[str, str, str]]) -> DataFrame:
    """``at`` (the column's place in ``columns``), ``value`` as text and ``rows``, for each column's non-null values.

    The text of a value tells it from all others of its type.
    """
    parts = []
    for table, df in tables.items():
        cells = [F.struct(F.lit(at).alias("at"), col_of(name).cast("string").alias("value"))
                 for at, (owner, name, _) in enumerate(columns) if owner == table]
        if cells:
            parts.append(df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())
                         .groupBy("at", "value").agg(F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_findings(tables: dict[str, DataFrame], key_over: float = 95.0) -> DataFrame:
    """Which columns may refer to a key column of another table, and how many rows refer to nothing?

    Key columns have a share of distinct values strictly above ``key_over`` percent. Returns a row
    for each column and key column of another table that have the type and at least one value in common:
    ``matched_percentage``, the share of the column's values found in the key column,
    and ``orphan_rows``, the rows whose value is not found there.
    """
    columns = comparable_columns(tables)
    owners, names, types = ([column[part] for column in columns] for part in range(3))
    values = column_values(tables, columns).checkpoint()
    sizes = values.groupBy("at").agg(F.count("*").alias("distinct_values"), F.sum("rows").alias("value_rows")).checkpoint()
    keys = [row["at"] for row in sizes.where(pct(F.col("distinct_values"), F.col("value_rows")) > key_over).collect()]
    pairs = [(at, key) for key in keys for at in range(len(columns)) if types[at] == types[key] and owners[at] != owners[key]]

    def of(each: list, at: str) -> Column:
        return F.array(*map(F.lit, each))[F.col(at)]

    # Sorted by value, the few columns that hold it stand together; nothing else has to be kept in memory.
    key = F.when(F.col("at").isin(keys), F.col("at"))
    matched = (values.where(F.col("at").isin({at for pair in pairs for at in pair}))
               .withColumn("type", of([types.index(t) for t in types], "at"))
               .withColumn("keys", F.collect_list(key).over(Window.partitionBy("type", "value")))
               .select("at", "rows", F.explode("keys").alias("key"))
               .where(of(owners, "at") != of(owners, "key"))
               .groupBy("at", "key").agg(F.count("*").alias("matched_values"), F.sum("rows").alias("matched_rows")))
    return (matched.join(sizes, "at")
            .select(of(owners, "at").alias("table_name"), of(names, "at").alias("column_name"),
                    of(owners, "key").alias("key_table"), of(names, "key").alias("key_column"),
                    pct(F.col("matched_values"), F.col("distinct_values")).alias("matched_percentage"),
                    (F.col("value_rows") - F.col("matched_rows")).alias("orphan_rows")))
