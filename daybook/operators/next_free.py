"""Allocate the earliest free offer at or after a requested time, giving earlier claims priority.

Claim order determines which claim gets which offer, but not the set of allocated offers, which
depends only on the number of claims per requested time. A partition in the middle of a hot
group can therefore initialise its state from counts of prior claims without waiting for their
results, so all partitions run in parallel.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.arrow import integers
from daybook.operators.joins import look_up, union_by_name
from daybook.operators.timeline import PARTITION_ID_COLUMN, Timeline

# Row types, in the order a task must process them.
_OPENING, _EARLIER_CLAIMS, _CLAIM = range(3)


def match_next_free(
    claims: DataFrame, offers: DataFrame, keys: Sequence[str], order: str, offer_id: str
) -> DataFrame:
    """Match each eligible claim, in ``order``, to the first free offer at or after its time.

    Both DataFrames need integer ``keys`` and an integer ``time``; claims also need ``eligible``.
    Ties on time go to the lowest ``offer_id``. Returns each claim's ``order`` and ``eligible``,
    ``available`` (whether an offer remained for it) and the other columns of its matched offer.
    A task holds a group's distinct times in memory, but never its rows.
    """
    timeline = Timeline.of(
        claims.select(*keys, order, "time", "eligible"), keys, [order]
    )
    key_partitions = timeline.rows.select(*keys, PARTITION_ID_COLUMN).distinct()
    offer_counts = (
        offers.groupBy(*keys, "time").count().join(key_partitions, list(keys))
    )
    claim_events = timeline.rows.withColumn("count", F.col("eligible").cast("bigint"))
    events_by_role = {_OPENING: offer_counts, _CLAIM: claim_events}
    if timeline.stretches > 1:
        events_by_role[_EARLIER_CLAIMS] = _count_prior_claims(timeline, key_partitions)

    events = union_by_name(
        df.withColumn("role", F.lit(role)) for role, df in events_by_role.items()
    )
    passthrough_schema = StructType(
        [events.schema[name] for name in (*keys, order, "eligible")]
    )
    assigned = (
        events.repartition(*keys, PARTITION_ID_COLUMN)
        .sortWithinPartitions(*keys, PARTITION_ID_COLUMN, "role", order, "time")
        .mapInArrow(
            partial(
                _assign_claims,
                [*keys, PARTITION_ID_COLUMN],
                list(passthrough_schema.names),
            ),
            passthrough_schema.add("time", "long").add("rank", "long"),
        )
        .withColumn("available", F.col("time").isNotNull())
    )
    candidates = look_up(
        offers, timeline.rows.select(*keys).distinct(), *keys, how="left_semi"
    )
    ranked_offers = Timeline.of(candidates, [*keys, "time"], [offer_id]).running_sums(
        rank=F.lit(1)
    )
    # Salt unmatched claims with non-positive ranks, which match no offer and avoid a hot join key.
    salted_rank = -F.pmod(F.xxhash64(order), F.lit(1 << 30))
    assigned = assigned.withColumn("rank", F.coalesce("rank", salted_rank))
    return assigned.join(ranked_offers, [*keys, "time", "rank"], "left").drop(
        *keys, "time", "rank"
    )


def _count_prior_claims(timeline: Timeline, key_partitions: DataFrame) -> DataFrame:
    """Count the eligible claims in preceding partitions, per group, partition and time."""
    keys = list(timeline.keys)
    split_groups = (
        key_partitions.groupBy(*keys)
        .agg(
            F.min(PARTITION_ID_COLUMN).alias("first"),
            F.max(PARTITION_ID_COLUMN).alias("last"),
        )
        .where(F.col("first") < F.col("last"))
    )
    window = Window.partitionBy(*keys, "time").orderBy(PARTITION_ID_COLUMN)
    return (
        timeline.rows.where("eligible")
        .groupBy(*keys, "time", PARTITION_ID_COLUMN)
        .count()
        .join(split_groups, keys)
        .withColumn(
            "until", F.coalesce(F.lead(PARTITION_ID_COLUMN).over(window), "last")
        )
        .withColumn("count", F.sum("count").over(window))
        .where(F.col(PARTITION_ID_COLUMN) < F.col("until"))
        .withColumn(
            PARTITION_ID_COLUMN,
            F.explode(F.sequence(F.col(PARTITION_ID_COLUMN) + 1, "until")),
        )
        .select(*keys, PARTITION_ID_COLUMN, "time", "count")
    )


class FreeOfferIndex:
    """Ascending index of the times at which a group still has free offers."""

    def __init__(self) -> None:
        self.times: list[int] = []
        self.offered: dict[int, int] = {}
        self.taken: dict[int, int] = {}

    def add(self, time: int, count: int) -> None:
        """Add ``count`` offers at ``time``, which must be later than all times added so far."""
        self.times.append(time)
        self.offered[time], self.taken[time] = count, 0

    def take(
        self, requested_time: int | None, count: int
    ) -> tuple[int | None, int | None]:
        """Allocate ``count`` offers at or after ``requested_time``.

        Returns the last allocated offer's time and its rank within that time, or ``(None, None)``
        if the offers run out. A ``count`` of zero returns the next free time and no rank.
        """
        index = (
            len(self.times)
            if requested_time is None
            else bisect_left(self.times, requested_time)
        )
        while index < len(self.times):
            time = self.times[index]
            if count == 0:
                return time, None
            allocated = min(count, self.offered[time] - self.taken[time])
            self.taken[time] += allocated
            if self.taken[time] == self.offered[time]:
                del self.times[index]
            count -= allocated
            if count == 0:
                return time, self.taken[time]
        return None, None


def _assign_claims(
    group_columns: Sequence[str], kept: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group = None
    free_offers = FreeOfferIndex()
    for batch in batches:
        groups = zip(*(integers(batch, name) for name in group_columns))
        roles, times, counts = (
            integers(batch, name) for name in ("role", "time", "count")
        )
        assignments = []
        for group, role, time, count in zip(groups, roles, times, counts):
            if group != current_group:
                current_group = group
                free_offers = FreeOfferIndex()
            if role == _OPENING:
                free_offers.add(time, count)
            elif role == _EARLIER_CLAIMS:
                free_offers.take(time, count)
            else:
                assignments.append(free_offers.take(time, count))
        yield (
            batch.select(kept)
            .filter(pa.array([role == _CLAIM for role in roles], pa.bool_()))
            .append_column(
                "time", pa.array([time for time, _ in assignments], pa.int64())
            )
            .append_column(
                "rank", pa.array([rank for _, rank in assignments], pa.int64())
            )
        )
