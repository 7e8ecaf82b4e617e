"""Customers that are registered more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.columns import col_of
from tablesmith.operators.cleaning import normalize_text_key
from tablesmith.operators.components import connected_components, links_by_shared_key
from tablesmith.operators.latest import greatest_per_group
from tablesmith.sources.tables import TableStore


def dedup_by_email(customers: DataFrame, email: str = "email", id_column: str = "customer_id") -> DataFrame:
    """One customer per normalized email (trimmed of spaces, lower-cased).

    Rows without an email are dropped. The survivor is the row with the smallest
    ``customer_id`` (NULL ids last); its email is replaced by the normalized one.
    Grouping is a grouped ``min`` with map-side partial aggregation, so an email shared
    by very many rows is pre-reduced on every executor.
    """
    cols = customers.columns
    keyed = (customers.where(col_of(email).isNotNull())
             .withColumn(email, normalize_text_key(col_of(email))))
    order = [col_of(id_column).isNull(), col_of(id_column)]
    return greatest_per_group(keyed, [email], order, least=True).select(*[col_of(c) for c in cols])


@dataclass
class DedupReport:
    table: DataFrame
    rows_before: int
    rows_after: int

    @property
    def removed(self) -> int:
        return self.rows_before - self.rows_after


def dedup_customers_by_email(store: TableStore, source: str, target: str, email: str = "email",
                              id_column: str = "customer_id") -> DedupReport:
    """Write the email-deduplicated customers to ``target`` and report the counts."""
    df = store.read(source)
    before = df.count()
    path = store.replace(dedup_by_email(df, email, id_column), target)
    written = store.spark.read.parquet(path)
    return DedupReport(written, before, written.count())


def _known(text: Column) -> Column:
    """Text trimmed of spaces and lower-cased; NULL if nothing is left."""
    key = normalize_text_key(text)
    return F.when(key != "", key)


def link_customers(customers: DataFrame) -> DataFrame:
    """Which customer ids belong to the same person?

    Two ids are linked when a row of one and a row of the other share the email, or
    first name, last name and the digits of the phone; case and surrounding spaces
    don't matter, and a missing part links nothing. Links carry on from id to id.
    Returns every non-null ``customer_id`` once with ``person_id``, the smallest id of the person.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    person = [_known(F.col("first_name")), _known(F.col("last_name")), F.when(digits != "", digits)]
    complete = person[0].isNotNull() & person[1].isNotNull() & person[2].isNotNull()
    keys = F.array(F.when(_known(F.col("email")).isNotNull(), F.array(_known(F.col("email")))), F.when(complete, F.array(*person)))
    known = customers.where(F.col("customer_id").isNotNull())
    links = links_by_shared_key(known.select("customer_id", F.explode(keys).alias("key")), "customer_id", "key")
    persons = connected_components(links)
    return (known.select("customer_id").distinct().join(persons, F.col("customer_id") == F.col("node"), "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))


def link_customers_job(store: TableStore, source: str, target: str, set_aside: str) -> DataFrame:
    """Write the map from customer id to person to ``target``, and rows without an id to ``set_aside``; return the map."""
    customers = store.read(source)
    store.replace(customers.where(F.col("customer_id").isNull()), set_aside)
    return store.spark.read.parquet(store.replace(link_customers(customers), target))
