"""Keeping the newest version of each keyed row.

``latest_per_key`` is the merge step of an upsert: given any mix of old and new
versions of rows, it keeps per key the version with the greatest ordering
value. It is a grouped ``max`` with map-side partial aggregation, and it is
idempotent and order-insensitive (merging the result with the same input again
gives the same table), which is what makes reruns and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablesmith.functions.columns import col_of
from tablesmith.operators.latest import greatest_per_group


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version``.

    Verbatim repeats are interchangeable; between different rows with the same
    version the tie is broken on the row's own values so the result is
    deterministic. Rows with a NULL key are not merged (see ``split_null_keys``).
    """
    return greatest_per_group(df.where(col_of(key).isNotNull()), [key], [col_of(version)])


def split_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, rows without one) - the latter are set aside, not merged."""
    return df.where(col_of(key).isNotNull()), df.where(col_of(key).isNull())
