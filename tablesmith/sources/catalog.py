"""Tables of the session's catalog that read data written elsewhere."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def database_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows the database that a qualified table name begins with."""
    try:
        return "." in name and spark.catalog.databaseExists(name.rpartition(".")[0])
    except AnalysisException:  # such as an unknown catalog in front of the database
        return False


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog table ``name`` (``database.table``) read the Parquet data at ``path``.

    An existing table changes its location in one update of the catalog, so readers see
    the old data or the new, and data that fails to be written changes nothing. Only a changed schema makes
    it necessary to drop the table's entry and create it again. Data is never deleted.
    """
    if spark.catalog.tableExists(name):
        kinds = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
        if kinds(spark.table(name)) == kinds(spark.read.parquet(path)):
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
            spark.catalog.refreshTable(name)
            return
        if spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type' and data_type = 'MANAGED'").count():
            raise ValueError(f"{name} has other columns, and dropping it would delete its data")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
