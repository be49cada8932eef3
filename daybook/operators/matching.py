"""First-come, first-served (FIFO) matching of claims to interchangeable offers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import union_by_name
from daybook.operators.timeline import Timeline


def match_in_order(
    claims: DataFrame,
    offers: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offer_id: str,
    eligible: Column | None = None,
) -> DataFrame:
    """Match each key's n-th eligible claim, sorted by ``order``, to its n-th lowest offer id.

    Returns every claim with ``offer_id`` (null if unmatched) and ``available`` (whether an offer
    remained after all earlier claims). Ineligible claims do not consume offers. Offer keys must
    not be null. Each claim consumes one offer, so all claims can be matched at once by rank.
    """
    eligible = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    events = union_by_name(
        [
            offers.select(*keys, offer_id, F.lit(False).alias("_claim")),
            claims.withColumns({"_claim": F.lit(True), "_eligible": eligible}),
        ]
    )
    is_claim = F.col("_claim")
    demand = F.col("_eligible").cast("int")
    running_counts = Timeline.of(
        events, keys, ["_claim", offer_id, *order]
    ).running_sums(_offered=(~is_claim).cast("int"), _claimed=demand)
    # Pair each offer with the claim of equal rank. Salt unranked claims to avoid window skew.
    rank = F.when(~is_claim, F.col("_offered")).when(
        F.col("_eligible"), F.col("_claimed")
    )
    salt = F.when(rank.isNull(), F.xxhash64(*order))
    matched = running_counts.withColumns(
        {
            offer_id: F.max(offer_id).over(Window.partitionBy(*keys, rank, salt)),
            "available": F.col("_claimed") - demand < F.col("_offered"),
        }
    )
    return matched.where(is_claim).select(*claims.columns, offer_id, "available")
