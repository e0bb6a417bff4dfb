"""Strict parsing of ISO trade dates.

A trade date is valid only when its text is exactly ``YYYY-MM-DD`` (ten
characters, digits and dashes) and names a real calendar day.  Anything else,
such as ``N/A``, an empty string, ``2019-02-30`` or ``2018-13-07``, parses to
NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.columns import as_col

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c) -> Column:
    """The DATE named by the text, or NULL when the text is not a valid ISO day."""
    c = as_col(c)
    shaped = (F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN)
    # Once the shape is checked, a cast validates the calendar day (NULL for 2019-02-30).
    return F.when(shaped, c.try_cast("date"))


def days_seen(c) -> Column:
    """Aggregate over dates of one month: a set bit for each day of the month that occurs.

    Grouped by month, it finds the distinct dates of long histories with few groups.
    """
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(c)))


def is_iso_date(c) -> Column:
    """True when the text is a valid ISO day (never NULL)."""
    return parse_iso_date(c).isNotNull()
