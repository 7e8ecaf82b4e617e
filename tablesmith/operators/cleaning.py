"""Cleaning transformations: deduplication, missing values, text, recipes.

All operators keep the input's columns, their order and their types unless
stated otherwise. Grouping operators (deduplication, means, modes) use hash
aggregation with map-side partial aggregation, so a key held by a third of the
rows is collapsed on each executor before the shuffle rather than sent to one
task. Fill values (means, modes) are computed by one small aggregate and then
applied as literals in a narrow projection.
"""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.columns import col_of, is_numeric_type, is_text_type, ntz_literal, require_columns
from tablesmith.functions.text import decimal_text_value, strict_iso_date, strict_json, trim_spaces
from tablesmith.operators.latest import any_per_group, greatest_per_group

# -- deduplication -------------------------------------------------------------


def deduplicate(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """Keep one whole row per combination of ``keys``; NULL keys group together.

    Without ``order_by`` the survivor is any row of its group. With
    ``order_by`` (a list of Column expressions, ascending) the row with the
    greatest ordering value survives; use ``F.desc``-free expressions and
    negate to prefer the smallest.
    """
    if not keys:
        raise ValueError("deduplication needs at least one key column")
    require_columns(df, keys)
    if order_by is None:
        return any_per_group(df, list(keys))
    return greatest_per_group(df, list(keys), list(order_by))


def deduplicate_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows before, distinct key combinations after, duplicates removed."""
    if not keys:
        raise ValueError("deduplication needs at least one key column")
    require_columns(df, keys)
    per_key = df.groupBy(*[col_of(k) for k in keys]).count()
    return per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))


# -- missing values --------------------------------------------------------------


def drop_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where every listed column (all columns when None) is non-NULL.

    NaN and empty text are values, not NULL.
    """
    columns = list(df.columns) if columns is None else list(columns)
    require_columns(df, columns)
    if not columns:
        return df
    cond = None
    for c in columns:
        term = col_of(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def drop_nulls_all(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL in any column."""
    return drop_nulls(df, None)


def _numeric_targets(df: DataFrame, columns: list[str] | None) -> list[T.StructField]:
    fields = {f.name: f for f in df.schema.fields}
    names = list(df.columns) if columns is None else list(columns)
    require_columns(df, names)
    return [fields[n] for n in names if is_numeric_type(fields[n].dataType)]


def fill_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs by literal values cast to each column's own type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in values and values[c] is not None:
            clock = isinstance(types[c], T.TimestampNTZType) and isinstance(values[c], datetime)
            value = ntz_literal(values[c]) if clock else F.lit(values[c])
            out.append(F.coalesce(col_of(c), value.cast(types[c])).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


def fill_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL becomes 0 of the column's type in the listed numeric columns."""
    return fill_values(df, {f.name: 0 for f in _numeric_targets(df, columns)})


# A decimal has up to 38 digits, and its sum over a table some more.
MEAN_DIGITS = 80


def column_means(df: DataFrame, columns: list[str] | None = None) -> dict[str, object]:
    """Mean of each listed numeric column, rounded half up to the column's scale
    (integers to whole numbers); None for an all-NULL column.

    Sums are exact (decimal) and the rounding is done on the exact quotient, so
    a mean of exactly x.5 always rounds up.
    """
    targets = _numeric_targets(df, columns)
    if not targets:
        return {}
    aggs = []
    for i, f in enumerate(targets):
        c = col_of(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            aggs.append(F.avg(c).alias(f"m{i}"))
        else:
            places = f.dataType.scale if isinstance(f.dataType, T.DecimalType) else 0
            aggs.append(F.sum(c.cast(f"decimal(38,{places})")).alias(f"s{i}"))
            aggs.append(F.count(c).alias(f"n{i}"))
    row = df.agg(*aggs).first()
    means: dict[str, object] = {}
    for i, f in enumerate(targets):
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            means[f.name] = row[f"m{i}"]
            continue
        total, n = row[f"s{i}"], row[f"n{i}"]
        if not n:
            means[f.name] = None
            continue
        scale = f.dataType.scale if isinstance(f.dataType, T.DecimalType) else 0
        with localcontext(prec=MEAN_DIGITS):
            exact = Decimal(total) / Decimal(n)
            means[f.name] = exact.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return means


def fill_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL becomes the column mean (rounded to the column's scale) in the listed
    numeric columns; non-numeric columns are skipped."""
    return fill_values(df, column_means(df, columns))


def column_modes(df: DataFrame, columns: list[str] | None = None, incomplete_only: bool = False) -> dict[str, object]:
    """Most frequent non-NULL value of each listed column, ties to the smallest.

    The values of all columns are counted together, in one shuffle after partial
    counts. None for an all-NULL column. With ``incomplete_only``, columns without a NULL are left out.
    """
    names = list(df.columns) if columns is None else list(columns)
    require_columns(df, names)
    if incomplete_only and names:
        missing = df.agg(*[F.count_if(col_of(name).isNull()) for name in names]).first()
        names = [name for name, nulls in zip(names, missing) if nulls]
    if not names:
        return {}
    # Values of different types have a column each, which is NULL for the others.
    kinds = list({df.schema[name].dataType.json(): df.schema[name].dataType for name in names}.values())
    cells = [F.struct(F.lit(at).alias("at"), *[
        (col_of(name) if df.schema[name].dataType == kind else F.lit(None).cast(kind)).alias(f"v{k}") for k, kind in enumerate(kinds)])
        for at, name in enumerate(names)]
    values = [f"v{k}" for k in range(len(kinds))]
    counted = (df.select(F.inline(F.array(*cells))).where(F.greatest(*[F.col(v).isNotNull() for v in values], F.lit(False)))
               .groupBy("at", *values).agg((-F.count("*")).alias("fewer")))
    top = {row["at"]: row["top"] for row in counted.groupBy("at").agg(F.min(F.struct("fewer", *values)).alias("top")).collect()}
    return {name: top[at][f"v{kinds.index(df.schema[name].dataType)}"] if at in top else None for at, name in enumerate(names)}


def fill_mode(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL becomes the most frequent non-NULL value of each listed column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    orderable = [c for c in (columns if columns is not None else df.columns)
                 if not isinstance(fields.get(c), (T.MapType, T.VariantType))]
    return fill_values(df, column_modes(df, orderable, incomplete_only=True))


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """NULL becomes the given value in each named column; empty text is kept."""
    require_columns(df, list(values))
    return fill_values(df, values)


# -- text ----------------------------------------------------------------------

TEXT_OPERATIONS = {
    "UPPERCASE": F.upper,
    "LOWERCASE": F.lower,
    "TRIM": trim_spaces,
    "REMOVE_SPECIAL_CHARS": lambda c: F.regexp_replace(c, r"[^a-zA-Z0-9 ]", ""),
}


def standardize_expr(df: DataFrame, column: str, operation: str) -> Column:
    """The standardized value of a text column (raises for other columns or operations)."""
    op = TEXT_OPERATIONS.get(operation)
    if op is None:
        raise ValueError(f"unknown text operation {operation!r}")
    require_columns(df, [column])
    dtype = df.schema[column].dataType
    if not is_text_type(dtype):
        raise ValueError(f"column {column!r} is {dtype.simpleString()}, not text")
    return op(col_of(column))


def standardize(df: DataFrame, column: str, operation: str) -> DataFrame:
    """Apply a text operation to one column in place; NULL stays NULL.

    UPPERCASE and LOWERCASE use full Unicode case mapping; TRIM strips U+0020
    only; REMOVE_SPECIAL_CHARS keeps ASCII letters, digits and spaces.
    """
    expr = standardize_expr(df, column, operation)
    return df.withColumn(column, expr)


def standardize_upper(df: DataFrame, column: str) -> DataFrame:
    return standardize(df, column, "UPPERCASE")


def standardize_lower(df: DataFrame, column: str) -> DataFrame:
    return standardize(df, column, "LOWERCASE")


def standardize_trim(df: DataFrame, column: str) -> DataFrame:
    return standardize(df, column, "TRIM")


def standardize_remove_special(df: DataFrame, column: str) -> DataFrame:
    return standardize(df, column, "REMOVE_SPECIAL_CHARS")


def normalize_text_key(c: Column) -> Column:
    """Lower-cased text with surrounding U+0020 spaces removed (tabs stay)."""
    return F.lower(trim_spaces(c))


def normalize_email(df: DataFrame, column: str = "email", keep: list[str] | None = None) -> DataFrame:
    """Rows with an email, the email trimmed of spaces and lower-cased.

    ``keep`` names the other columns to return (all when None); columns keep
    their order in the input.
    """
    wanted = set(df.columns if keep is None else keep) | {column}
    out = [normalize_text_key(col_of(c)).alias(c) if c == column else col_of(c)
           for c in df.columns if c in wanted]
    return df.where(col_of(column).isNotNull()).select(*out)


# -- recipes -------------------------------------------------------------------


def clean_numeric(df: DataFrame, quantity: str = "quantity", price: str = "price",
                  key: str = "order_id") -> DataFrame:
    """Missing quantities and unreadable text prices become 0; their product is added."""
    qty = F.coalesce(col_of(quantity), F.lit(0).cast(df.schema[quantity].dataType))
    prc = F.coalesce(decimal_text_value(col_of(price)), F.lit(0).cast("decimal(10,2)"))
    cleaned = df.select(col_of(key), qty.alias("quantity"), prc.alias("price"))
    return cleaned.withColumn("total", F.col("quantity") * F.col("price"))


def parse_dates(df: DataFrame, column: str = "date_string", as_name: str = "order_date") -> DataFrame:
    """Add the parsed yyyy-MM-dd date and drop rows whose text is not a valid date."""
    parsed = df.withColumn(as_name, strict_iso_date(col_of(column)))
    return parsed.where(F.col(as_name).isNotNull())


# Canonical product categories and the upper-cased spellings that map to each.
CATEGORY_SYNONYMS = {
    "Electronics": ["ELECTRONICS", "ELECTRONIC", "TECH"],
    "Clothing": ["CLOTHING", "CLOTHES", "APPAREL"],
    "Food": ["FOOD", "GROCERY", "GROCERIES"],
}


def map_categories(df: DataFrame, column: str = "category", synonyms: dict | None = None,
                   default: str = "Other", as_name: str = "standardized_category") -> DataFrame:
    """Map free text to canonical labels by case-insensitive synonym lists.

    The first matching list wins; no trimming is applied; NULL and unmatched
    text get ``default``.
    """
    synonyms = CATEGORY_SYNONYMS if synonyms is None else synonyms
    up = F.upper(col_of(column))
    expr = None
    for label, words in synonyms.items():
        cond = up.isin(*[w.upper() for w in words])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(as_name, expr)


def flatten_json(df: DataFrame, column: str, schema: str | T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Turn the fields of a JSON-object text column into typed columns.

    Text that is NULL, not one valid JSON object, or lacks a field gives NULL fields.
    """
    keep = [c for c in df.columns if c != column] if keep is None else keep
    text = F.when(strict_json(col_of(column)).isNotNull(), col_of(column))
    parsed = F.from_json(text, schema, {"allowSingleQuotes": "false"})
    struct_type = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    return df.select(*[col_of(c) for c in keep],
                     *[parsed[f.name].alias(f.name) for f in struct_type.fields])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert columns to the given types; unreadable values become NULL.

    Text converted to a decimal type must be a plain decimal number once
    trimmed of spaces ('12,34', '$12.34' and '' are unreadable) and fit the type
    after rounding half up.
    """
    require_columns(df, list(types))
    out = []
    for f in df.schema.fields:
        if f.name not in types:
            out.append(col_of(f.name))
            continue
        target = T.DataType.fromDDL(types[f.name])
        c = col_of(f.name)
        if isinstance(target, T.DecimalType) and is_text_type(f.dataType):
            expr = decimal_text_value(c, target.precision, target.scale)
        else:
            expr = c.try_cast(target)
        out.append(expr.alias(f.name))
    return df.select(*out)
