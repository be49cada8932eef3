"""Month and duration expressions for naive timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import TIME


def month_of(column: str) -> Column:
    """Return the timestamp's month, formatted as yyyy-MM."""
    return F.substring(F.col(column).cast("date").cast("string"), 1, 7)


def in_month(column: str, month: str) -> Column:
    """Check whether the timestamp is in the yyyy-MM month, using a range for predicate pushdown."""
    start = datetime.strptime(month, "%Y-%m")
    if start.isoformat()[:7] != month:
        raise ValueError(f"month must be written yyyy-MM, not {month!r}")
    month_start = F.lit(start.isoformat()).cast(TIME)
    next_month_start = month_start + F.make_ym_interval(months=F.lit(1))
    return (F.col(column) >= month_start) & (F.col(column) < next_month_start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal.

    Avoids ``timestamp_diff``, which shifts times that fall in the session time zone's DST gap.
    """
    return (end.cast(TIME) - start.cast(TIME)).cast("decimal(18,6)")
