"""Validation and aggregation of star ratings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import RATING_RANGE

RATING_AGG_COLUMNS = ("review_count", "rating_count", "rating_sum")


def bad_rating() -> Column:
    """Check whether ``rating`` is outside the allowed range. Null ratings are valid."""
    return F.col("rating").isNotNull() & ~F.col("rating").between(*RATING_RANGE)


def rating_aggregates() -> list[Column]:
    """Return the additive ``RATING_AGG_COLUMNS`` aggregates, from which a mean can be computed."""
    return [
        F.count("*").alias("review_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def mean_rating(
    scale: int, rating_sum: Column | None = None, count: Column | None = None
) -> Column:
    """Return ``rating_sum / count`` rounded half up, or null if there are no ratings.

    The inputs default to the ``rating_sum`` and ``rating_count`` columns. Integer arithmetic is
    used because a floating-point mean rounds ties such as 41/40 incorrectly, and a decimal mean
    is rounded twice, which turns 455/101 into 4.51.
    """
    rating_sum = F.col("rating_sum") if rating_sum is None else rating_sum
    count = F.nullifzero("rating_count" if count is None else count)
    unscaled = F.call_function("div", rating_sum * (2 * 10**scale) + count, count * 2)
    return (unscaled * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({scale + 1},{scale})"
    )
