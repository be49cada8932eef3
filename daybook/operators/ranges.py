"""Split rows into contiguous ranges of roughly equal size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each range boundary is accurate to within 0.1% of the row count.
QUANTILE_ACCURACY = 1000


def balanced_range_predicates(
    df: DataFrame, range_key: Column, num_ranges: int
) -> list[Column]:
    """Return predicates for up to ``num_ranges`` contiguous ranges of a non-null integer key.

    Every row matches exactly one predicate. An empty DataFrame yields an empty list.
    """
    if num_ranges < 1:
        raise ValueError(f"there must be at least one part, not {num_ranges}")
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = F.percentile_approx(range_key, probabilities, QUANTILE_ACCURACY)
    min_key, bounds, max_key = df.agg(
        F.min(range_key), quantiles, F.max(range_key)
    ).first()
    if max_key is None:
        return []
    ends = sorted(
        {bound for bound in bounds[:-1] if min_key <= bound < max_key} | {max_key}
    )
    starts = [min_key, *(end + 1 for end in ends[:-1])]
    return [range_key.between(start, end) for start, end in zip(starts, ends)]
