"""Loading raw order deliveries.

* ``upsert_orders`` merges raw order rows into a clean orders table keyed by
  ``order_id``, keeping the newest delivered version (``ingested_at``); rows
  without an id are set aside. Each load writes only its own rows; reruns over
  the same input leave the table unchanged.
* ``load_typed_orders`` turns raw rows into typed rows (dates and prices parsed
  from text, missing quantities defaulted) and sets aside rows whose date text
  is unreadable, with their raw values, for inspection.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import decimal_text_value, strict_iso_date
from tablesmith.operators.upsert import latest_per_key, split_null_keys
from tablesmith.streaming.changelog import ChangelogTable, appended_rows
from tablesmith.sources.tables import TableStore

TYPED_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "price",
                       "total", "order_status"]


@dataclass
class LoadResult:
    table: DataFrame
    set_aside: DataFrame


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def upsert_orders(store: TableStore, raw: DataFrame, target: str, set_aside: str,
                  compact_every: int | None = 20) -> LoadResult:
    """Merge ``raw`` into the clean orders table ``target`` (newer ``ingested_at``
    wins) and add rows with a NULL ``order_id`` to ``set_aside``.

    The table is a changelog under the store's folder: each load writes only its
    own rows, folded to one per order, so a load costs the size of the load, not
    of the table. Reading folds the latest snapshot with newer loads; every
    ``compact_every`` loads the changelog is folded into a new snapshot. Because
    the fold is idempotent, loading the same rows again (a rerun after a stop)
    leaves the table unchanged.
    """
    spark = store.spark
    if not store.write_dir:
        raise ValueError("this table store has no write_dir")
    keyed, unkeyed = split_null_keys(raw, "order_id")
    table = ChangelogTable(spark, f"{store.write_dir}/{target}", _ddl(raw), _latest_order)
    batch_id = table.next_batch_id()
    table.write_batch(_latest_order(keyed), batch_id)
    aside_root = f"{store.write_dir}/{set_aside}"
    unkeyed.write.mode("errorifexists").parquet(f"{aside_root}/batch_id={batch_id}/attempt_id={uuid.uuid4().hex}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        table.compact()
    aside = appended_rows(spark, aside_root, reruns=True)
    return LoadResult(table.current(), aside)


def _latest_order(df: DataFrame) -> DataFrame:
    return latest_per_key(df, "order_id", "ingested_at")


def typed_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed order rows with a valid yyyy-MM-dd date, raw rows set aside)."""
    parsed = raw.withColumn("__date", strict_iso_date(F.col("date_string")))
    good = parsed.where(F.col("__date").isNotNull())
    bad = parsed.where(F.col("__date").isNull()).drop("__date")
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    price = F.coalesce(decimal_text_value(F.col("price")), F.lit(0).cast("decimal(10,2)"))
    typed = good.select("order_id", "customer_id", "product_id", F.col("__date").alias("order_date"),
                        qty.alias("quantity"), price.alias("price"), "order_status")
    typed = typed.withColumn("total", F.col("quantity") * F.col("price")).select(*TYPED_ORDER_COLUMNS)
    return typed, bad.withColumn("reason", F.lit("date_string is not a valid yyyy-MM-dd date"))


def load_typed_orders(store: TableStore, raw: DataFrame, target: str, set_aside: str) -> LoadResult:
    """Write typed order rows to ``target`` and unreadable-date rows to ``set_aside``."""
    typed, bad = typed_orders(raw)
    path = store.replace(typed, target)
    aside_path = store.replace(bad, set_aside)
    spark = store.spark
    return LoadResult(spark.read.parquet(path), spark.read.parquet(aside_path))
