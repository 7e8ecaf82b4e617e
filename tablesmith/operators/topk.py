"""Exact "latest n" over logs that hold several rows per entry.

The result log repeats a result in identical rows, and the run log holds
several snapshots per run, all with the run's start time. A report of the n
latest entries must count each entry once, but deduplicating or folding the
whole log first would shuffle all of it for a hundred rows.

``top_rows_for_keys`` instead takes a bounded top-L of raw rows in the report's
order (each task keeps L rows, one task merges them) with the key as the last
sort column, so the rows of one key are adjacent. If those L rows hold more
than n distinct keys, the first n keys are complete and the answer lies within
them; otherwise L grows fourfold and the bounded top-k runs again. Typically
one pass suffices. The loop moves only two numbers to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_rows_for_keys(df: DataFrame, order: list[Column], key: str, n: int,
                      first_window: int | None = None) -> DataFrame:
    """Rows of ``df`` that include every row of the first ``n`` distinct keys in
    ``order`` (which must end with the key, so rows of one key are adjacent).
    Rows of later keys may be present, possibly partially."""
    window = first_window or max(2 * n, n + 16)
    while True:
        top = df.orderBy(*order).limit(window)
        stats = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
        if stats["rows"] < window or stats["keys"] > n:
            return top
        window *= 4
