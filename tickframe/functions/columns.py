"""Null-safe arithmetic helpers.

Spark 4 runs with ANSI mode on, where ``x / 0`` raises.  These helpers use
``try_divide`` so a zero or missing divisor yields NULL, and turn NaN into
NULL so it never leaks into results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator; NULL when either is NULL, the divisor is 0, or the result is NaN."""
    return nan_to_null(F.try_divide(as_col(numerator), as_col(denominator)))


def usable_positive(c) -> Column:
    """True when the value is non-NULL, not NaN and strictly positive (NaN > 0 is true in Spark)."""
    c = as_col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))
