"""Named tables over Parquet, with atomic whole-table replacement.

A ``TableStore`` resolves a table name to data. Tables written by the store live
under ``write_dir/<name>/`` as immutable version folders ``v-<utc time>-<id>/``
plus a small commit log ``commits/version=<version>/`` (one JSON record per
committed version).
Replacing a table writes a new version folder and then appends one commit
record; the version becomes current only when that record is committed.
Consequences:

* replacing a table never deletes or rewrites the data being read, so a job may
  use the same table as source and target;
* a failed or interrupted write leaves the previous version current (the
  unfinished folder is never named by a commit record);
* a lost executor only causes task retries inside Spark's commit protocol.

Old versions stay in place for readers that already hold them; their retention
is left to the storage's own lifecycle rules.

Tables that the store did not write are read from ``read_dirs`` as
``<dir>/<name>.parquet`` (a file or a folder of part files), or else from the
session's catalog, where a name may be qualified (``catalog.database.table``). A
table that is replaced under the qualified name of an existing database also becomes
a table of the catalog, which reads the current version.
"""

from __future__ import annotations

import datetime as _dt
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesmith.sources.catalog import database_exists, point_table

_VERSION_PREFIX = "v-"
_COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP_NTZ"


class TableNotFound(LookupError):
    """Raised when a table name resolves to no stored data."""


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def local_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A few rows as a frame that takes no more tasks than rows and starts no Python workers.

    Log rows and commit records are written by the thousand where many jobs run, next
    to tasks that keep the executors busy.
    """
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}), schema)


def _safe_name(name: str) -> str:
    if not name or "/" in name or name.startswith(".") or name.startswith("_"):
        raise ValueError(f"invalid table name {name!r}")
    return name


class TableStore:
    """Resolve table names for reading and replace tables by writing new versions."""

    def __init__(self, spark: SparkSession, read_dirs, write_dir: str | None = None):
        if isinstance(read_dirs, str):
            read_dirs = [read_dirs]
        self.spark = spark
        self.read_dirs = [d.rstrip("/") for d in read_dirs]
        self.write_dir = write_dir.rstrip("/") if write_dir else None

    # -- locations ---------------------------------------------------------
    def _managed_root(self, name: str) -> str | None:
        if not self.write_dir:
            return None
        return f"{self.write_dir}/{_safe_name(name)}"

    def current_version(self, name: str) -> str | None:
        """Path of the newest committed version written by this store, if any.

        Commit records sit in ``commits/version=<version>/`` folders, so the
        committed versions are read off the file listing without running a job.
        """
        root = self._managed_root(name)
        if root is None:
            return None
        try:
            files = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/commits").inputFiles()
        except AnalysisException:
            return None
        versions = [seg.split("=", 1)[1] for f in files for seg in f.split("/")
                    if seg.startswith("version=" + _VERSION_PREFIX)]
        return f"{root}/{max(versions)}" if versions else None

    def _open(self, name: str) -> tuple[str, DataFrame]:
        if database_exists(self.spark, name) and self.spark.catalog.tableExists(name):
            return name, self.spark.table(name)
        managed = self.current_version(name)
        if managed:
            return managed, self.spark.read.parquet(managed)
        for d in self.read_dirs:
            path = f"{d}/{_safe_name(name)}.parquet"
            try:
                return path, self.spark.read.parquet(path)
            except AnalysisException:
                continue
        try:
            return name, self.spark.table(name)
        except AnalysisException:
            pass
        raise TableNotFound(f"table {name!r} does not exist")

    def location(self, name: str) -> str:
        """Where the current data of ``name`` is read from."""
        return self._open(name)[0]

    def exists(self, name: str) -> bool:
        try:
            self._open(name)
            return True
        except (TableNotFound, ValueError):
            return False

    # -- reading and writing -----------------------------------------------
    def read(self, name: str) -> DataFrame:
        return self._open(name)[1]

    def replace(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as the new current version of ``name`` and return its path.

        The previous version stays current until the new one is committed, so the
        source of ``df`` may be ``name`` itself.
        """
        root = self._managed_root(name)
        if root is None:
            raise ValueError("this table store has no write_dir")
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        version = f"{_VERSION_PREFIX}{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        path = f"{root}/{version}"
        df.write.mode("errorifexists").parquet(path)
        local_rows(self.spark, [(version, now)], _COMMIT_SCHEMA).write.mode("append").partitionBy("version").json(f"{root}/commits")
        if database_exists(self.spark, name):
            point_table(self.spark, name, path)
        return path
