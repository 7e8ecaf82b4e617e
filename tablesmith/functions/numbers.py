"""Exact percentage and rounding expressions.

Percentages are computed from integer counts with integer arithmetic so that
"rounded half up" means exactly that: 23 of 4,000 is 0.575 and becomes 0.58,
whereas rounding the double 0.575 (stored as 0.57499...) could give 0.57.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_up_ratio(n: Column, d: Column, places: int) -> Column:
    scale = 10 ** places
    n = n.cast("long")
    d = d.cast("long")
    # floor((n * 100 * scale * 2 + d) / (2 * d)) is n*100/d rounded half up to `places`.
    quotient = F.call_function("div", n * (200 * scale) + d, d * 2)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(quotient.cast("double") / scale)


def pct(n: Column, d: Column) -> Column:
    """``n * 100 / d`` rounded half up to 2 places; NULL when ``d`` is 0 or NULL."""
    return _half_up_ratio(n, d, 2)


def share(n: Column, d: Column, places: int = 1) -> Column:
    """``n * 100 / d`` rounded half up to ``places``; NULL when ``d`` is 0 or NULL."""
    return _half_up_ratio(n, d, places)


def round_half_up(x: Column, places: int) -> Column:
    """Round a double half up (away from zero on ties of its decimal form)."""
    return F.round(x, places)


def mean_of_hundredths(c: Column) -> Column:
    """Mean of doubles that hold two decimal places, rounded half up to two places.

    Whole hundredths are summed and divided as integers, so a mean of exactly
    49.755 gives 49.76; NULL without values.
    """
    n = F.count(c)
    total = F.sum(F.round(c * 100).try_cast("long"))
    mean = F.call_function("div", total * 2 + n, n * 2).cast("double") / 100
    return F.when(n > 0, mean)


def exact_mean(c: Column, dtype) -> Column:
    """Mean as a double; decimal columns are summed exactly before one division.

    Spark's own decimal average keeps only four more decimal places than the
    input, which would round means such as 2037.839533 to 2037.8395.
    """
    from pyspark.sql import types as T

    if isinstance(dtype, T.DecimalType) and dtype.precision <= 28:
        return F.sum(c).cast("double") / F.count(c)
    return F.avg(c.cast("double"))
