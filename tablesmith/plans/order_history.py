"""Every delivered version of each order, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import col_of
from tablesmith.operators.latest import greatest_per_group
from tablesmith.operators.upsert import split_null_keys
from tablesmith.sources.tables import TableStore


def delivered_states(deliveries: DataFrame) -> DataFrame:
    """One row for each order and time of delivery; of different rows at one time, the one that an upsert keeps.

    Rows without a time of delivery come before all others.
    """
    return greatest_per_group(deliveries, ["order_id", "ingested_at"], [])


def order_versions(states: DataFrame) -> DataFrame:
    """Join successive equal states to versions, valid from ``valid_from`` until before ``valid_to`` (NULL: still valid)."""
    columns = [c for c in states.columns if c != "ingested_at"]
    by_time = Window.partitionBy("order_id").orderBy("ingested_at")
    state = F.struct(*[col_of(c) for c in columns])
    changed = states.withColumn("_before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("_before")))
    return changed.select(*[col_of(c) for c in columns], F.col("ingested_at").alias("valid_from"),
                          F.lead("ingested_at").over(by_time).alias("valid_to"))


def add_to_order_history(store: TableStore, delivered: DataFrame, history: str, states: str, set_aside: str) -> DataFrame:
    """Add ``delivered`` order rows to the table ``history`` and return it.

    ``states`` keeps a row for each order and time of delivery, also where nothing changed, as a
    row that comes late may part what was one version. So the history is the same in whatever
    portions and order the rows come, and however often. Rows without an ``order_id`` go to
    ``set_aside``, each different row once.
    """
    keyed, unkeyed = split_null_keys(delivered, "order_id")
    known = lambda rows, name: rows.unionByName(store.read(name)) if store.exists(name) else rows
    store.replace(known(unkeyed, set_aside).distinct(), set_aside)
    store.replace(delivered_states(known(keyed, states)), states)
    return store.spark.read.parquet(store.replace(order_versions(store.read(states)), history))
