"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are sums, so a change is all that is needed to keep them right: documents that
come count up, documents that go count down, and a revised count is one of each. Changes
are summed before they are stored. Every batch has a name and counts once, however
often it is sent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.byte_bpe import byte_bpe_encoder

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["n_documents", "n_tokens"]


def count_tokens(documents: DataFrame, tokenizer_json: str, version: str | None = None) -> DataFrame:
    """Tokens of every whole text (null: none), under the tokenizer's ``version`` (its file name, if not given).

    Takes ``doc_id``, ``text``, ``source`` and ``lang``; returns ``doc_id``, ``source``, ``lang``,
    ``tokenizer`` and ``tokens``, a row for each row. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_json)
        for batch in batches:
            tokens = pa.array((len(encode(t)) if t else 0 for t in batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "source", "lang")), tokens], ["doc_id", "source", "lang", "tokens"])

    version = version or os.path.basename(tokenizer_json).partition(".")[0]
    text = lambda name: F.col(name).cast("string")
    return (documents.select(F.col("doc_id").cast("long"), text("source"), text("lang"), text("text"))
            .mapInArrow(count, "doc_id long, source string, lang string, tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens"))


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes that count ``added`` rows up and ``removed`` rows down.

    Both have the columns of ``count_tokens``. A document with a revised count, source or
    language stands in both: as it was in ``removed``, as it is now in ``added``.
    """
    signed = [rows.select(*KEYS, F.lit(sign).cast("long").alias("n_documents"), (sign * F.col("tokens")).alias("n_tokens"))
              for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
    if not signed:
        raise ValueError("nothing was added or removed")
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class TokenRollup:
    """Totals under ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        """One attempt for each batch: the first that was committed."""
        return (self._read("commits", "batch string, attempt string, at timestamp")
                .groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt")))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply ``changes`` under the name ``batch``; False if that batch was applied before.

        The summed changes are written first and count from the moment their commit
        record exists, so a stopped attempt leaves the totals as they were. Where two
        writers send one batch at once, the first record counts.
        """
        if self._commits().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
        (sums.where("n_documents != 0 or n_tokens != 0").withColumn("attempt", F.lit(attempt))
         .write.mode("append").parquet(f"{self.path}/changes"))
        (self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
         .write.mode("append").parquet(f"{self.path}/commits"))
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``n_documents`` and ``n_tokens`` over all batches.

        A missing source or language is a group of its own; groups without documents are left out.
        """
        changes = self._read("changes", "source string, lang string, tokenizer string, n_documents long, n_tokens long, attempt string")
        return (changes.join(self._commits(), "attempt", "left_semi").groupBy(*KEYS)
                .agg(*[F.sum(c).alias(c) for c in SUMS]).where("n_documents != 0 or n_tokens != 0"))
