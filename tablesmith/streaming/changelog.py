"""A changelog table written by a streaming query, read through a fold.

Each micro-batch appends its rows under ``changes/batch_id=<n>/attempt_id=<id>/``.
Writing a new attempt folder (never overwriting) means a batch that is replayed
after a crash adds an identical second attempt instead of deleting anything;
readers then see each batch once:

* for *idempotent folds* (latest version per key, state of a run), extra copies
  of a batch change nothing, so the reader simply folds all rows;
* for *additive* rows (counts), the reader keeps one attempt per batch by
  dropping repeats of ``(batch_id, key...)``, since a replayed batch produces
  the same rows.

The current table is therefore ``fold(all changes)``. Because the fold is
associative, ``compact`` can fold the changes seen so far into a snapshot
version, after which readers fold the snapshot with newer changes only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources.tables import TableStore


def appended_rows(spark: SparkSession, path: str, reruns: bool = False) -> DataFrame:
    """Rows appended under ``path`` by batch, repeats included, whatever was written twice.

    Attempts of one batch hold the same rows, so a row counts as often as in one of
    them. With ``reruns``, batches may be reruns of each other too, and a row counts as
    often as in the batch that has it most often.
    """
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in ("batch_id", "attempt_id")]
    counted = (rows.groupBy(*rows.columns).agg(F.count("*").alias("__n"))
               .groupBy(*columns, "batch_id").agg(F.max("__n").alias("__n"))
               .groupBy(*columns).agg((F.max if reruns else F.sum)("__n").cast("int").alias("__n")))
    return counted.withColumn("__n", F.explode(F.sequence(F.lit(1), "__n"))).select(*columns)


class ChangelogTable:
    """Changes appended per micro-batch, folded into the current table on read."""

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 fold: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = fold
        self._snapshots = TableStore(spark, [], write_dir=f"{self.path}/snapshots")

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def next_batch_id(self) -> int:
        """One more than the highest batch written so far (0 for a new table),
        read off the file listing; for callers that append batches themselves."""
        try:
            files = self.spark.read.parquet(self.changes_path).inputFiles()
        except AnalysisException:
            return 0
        ids = [int(seg.split("=", 1)[1]) for f in files for seg in f.split("/") if seg.startswith("batch_id=")]
        return max(ids) + 1 if ids else 0

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: append this batch's rows as a new attempt."""
        target = f"{self.changes_path}/batch_id={batch_id}/attempt_id={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    def _changes(self, after_batch: int | None = None) -> DataFrame:
        try:
            df = self.spark.read.parquet(self.changes_path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema).withColumns(
                {"batch_id": F.lit(0).cast("long"), "attempt_id": F.lit("")})
        if after_batch is not None:
            df = df.where(F.col("batch_id") > after_batch)
        return df

    def _rows(self) -> DataFrame:
        """The latest snapshot, if any, and newer changes."""
        snap = self._snapshots.current_version("state")
        if snap is None:
            return self._changes()
        snapshot = self.spark.read.parquet(snap)
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        return snapshot.unionByName(self._changes(upto).drop("attempt_id"), allowMissingColumns=True)

    def current(self) -> DataFrame:
        """The folded table."""
        columns = [c.strip().split(" ")[0] for c in self.schema.split(", ")]
        return self.fold(self._rows()).select(*columns)

    def compact(self) -> str:
        """Fold the last snapshot and newer changes into a new snapshot version and return its path."""
        rows = self._rows()
        upto = rows.agg(F.max("batch_id")).first()[0]
        folded = self.fold(rows).withColumn("batch_id", F.lit(upto).cast("long"))
        return self._snapshots.replace(folded, "state")
