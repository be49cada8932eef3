"""Skew-resistant running aggregates and gapless sequential IDs.

A window partitioned by key sends all of a hot key's rows to one task, and an unpartitioned
window sends it the whole table. This module range-partitions by key and order columns instead,
so partitions are roughly equal in size and a hot key can span many of them. Results are
computed within each partition, then combined with small aggregates from preceding partitions.
"""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.sources.folders import materialize

PARTITION_ID_COLUMN = "_stretch"


@dataclass(frozen=True)
class Timeline:
    """Rows range-partitioned and sorted by ``keys`` and ``order`` into ``stretches`` partitions."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    stretches: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Range-partition, sort and materialize ``df``. ``order`` must be unique within a key."""
        sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        materialized_df = materialize(
            sorted_df.withColumn(PARTITION_ID_COLUMN, F.spark_partition_id())
        )
        return cls(materialized_df, keys, order, materialized_df.rdd.getNumPartitions())

    def running_sums(self, **exprs: Column) -> DataFrame:
        """Add a per-key running sum column for each named expression, treating nulls as 0."""
        return self.running(sums=exprs, maxima={})

    def running_maxima(
        self, onto: DataFrame | None = None, **exprs: Column
    ) -> DataFrame:
        """Add a per-key running maximum column for each named expression, ignoring nulls.

        ``onto`` optionally supplies the timeline's rows with extra columns to keep in the result.
        """
        return self.running(sums={}, maxima=exprs, onto=onto)

    def running(
        self,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
        onto: DataFrame | None = None,
    ) -> DataFrame:
        """Compute running sums and maxima together, sharing one window to avoid a second pass."""
        df = self.rows if onto is None else onto
        agg_exprs = {name: F.sum(expr) for name, expr in sums.items()}
        agg_exprs |= {name: F.max(expr) for name, expr in maxima.items()}
        running_window = (
            Window.partitionBy(PARTITION_ID_COLUMN, *self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        carry_cols = dict.fromkeys(agg_exprs, F.lit(None))
        if self.stretches > 1:
            carry_df = F.broadcast(self._carries(agg_exprs, sums))
            df = df.join(
                carry_df,
                _null_safe_conditions("_carry", PARTITION_ID_COLUMN, *self.keys),
                "left",
            )
            carry_cols = {name: F.col("_carry")[name] for name in agg_exprs}
        running_cols = {
            name: (_null_safe_add if name in sums else F.greatest)(
                carry_cols[name], expr.over(running_window)
            )
            for name, expr in agg_exprs.items()
        }
        return df.withColumns(running_cols).drop("_carry", PARTITION_ID_COLUMN)

    def _carries(
        self, agg_exprs: Mapping[str, Column], sums: Container[str]
    ) -> DataFrame:
        """Compute each key's carry-over aggregates from preceding partitions.

        Only a partition's first key can have rows in an earlier one. That leaves one key per
        partition and at most two rows per partition at any data size, which is safe to broadcast.
        """
        first_rows = self.rows.where(_row_number_in_partition() == 1)
        boundary_keys = first_rows.select(F.struct(*self.keys).alias("_head"))
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(PARTITION_ID_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = [
            (F.sum if name in sums else F.max)(name).over(preceding_window).alias(name)
            for name in agg_exprs
        ]
        return (
            self.rows.join(
                F.broadcast(boundary_keys),
                _null_safe_conditions("_head", *self.keys),
                "left_semi",
            )
            .groupBy(PARTITION_ID_COLUMN, *self.keys)
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .select(
                F.struct(PARTITION_ID_COLUMN, *self.keys, *carry_cols).alias("_carry")
            )
        )


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.zeroifnull(carried) + F.zeroifnull(own)


def _null_safe_conditions(struct_col: str, *columns: str) -> list[Column]:
    return [F.col(name).eqNullSafe(F.col(struct_col)[name]) for name in columns]


def _row_number_in_partition() -> Column:
    """Return the 1-based row number in a partition, from the monotonic ID's lower 33 bits."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1


def assign_ids(
    df: DataFrame,
    order: Sequence[str],
    condition: Column | None = None,
    **last_ids: int
) -> DataFrame:
    """Assign gapless IDs, sorted by ``order``, to rows matching ``condition``; others get null.

    ``last_ids`` maps each ID column to its last used value. The result is materialized, so
    multiple tables can be derived from it without recomputing the input.
    """
    is_skipped = (
        F.lit(False) if condition is None else ~F.coalesce(condition, F.lit(False))
    )
    indexed_df = materialize(
        df.withColumn("_skipped", is_skipped)
        .repartitionByRange(*order)
        .sortWithinPartitions("_skipped", *order)
        .withColumns(
            {
                PARTITION_ID_COLUMN: F.spark_partition_id(),
                "_place": _row_number_in_partition(),
            }
        )
    )
    row_number = F.when(
        ~F.col("_skipped"), _partition_offset(indexed_df) + F.col("_place")
    )
    numbered_df = indexed_df.withColumns(
        {name: row_number + last_id for name, last_id in last_ids.items()}
    )
    return numbered_df.drop("_skipped", "_place", PARTITION_ID_COLUMN)


def _partition_offset(indexed_df: DataFrame) -> Column:
    """Return the number of non-skipped rows in preceding partitions, using per-partition counts."""
    num_partitions = indexed_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return F.lit(0)
    counts = dict(
        indexed_df.where(~F.col("_skipped"))
        .groupBy(PARTITION_ID_COLUMN)
        .count()
        .collect()
    )
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(num_partitions)),
        initial=0,
    )
    return F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"),
        F.col(PARTITION_ID_COLUMN),
    )
