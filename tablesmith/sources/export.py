"""CSV export with a header row that reads back unchanged.

Text holding commas, quotes or line breaks is quoted, quotes inside text are
doubled, NULL is written as an empty field and empty text as ``""``.
Timestamps keep their microseconds. The export is written by all executors in
parallel as part files of one folder; ``single_file=True`` funnels a small
report through one task instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Writing: empty text is quoted so it stays apart from NULL (an empty field).
WRITE_OPTIONS = {**_COMMON, "emptyValue": '""'}
# Reading: records may span lines. A quoted empty field is read as a marker
# that is then turned back into empty text, since Spark would otherwise read it
# as NULL like an unquoted empty field.
_EMPTY_MARK = "\u0000"
READ_OPTIONS = {**_COMMON, "multiLine": "true", "emptyValue": _EMPTY_MARK}


def _flat_schema(df: DataFrame) -> None:
    nested = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    if nested:
        raise ValueError(f"CSV cannot hold nested column(s) {', '.join(nested)}; "
                         "drop them or convert them with to_json first")


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header under the new folder ``path``."""
    _flat_schema(df)
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back an export written by ``export_csv``."""
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])
