"""Lookup joins and keyed updates."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "_matched"


def force_reshuffle(key: str) -> Column:
    """Wrap a join key in a no-op expression so Spark cannot reuse existing partitioning on it.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle and no
    downstream operator relies on the join's output partitioning. This can ensure either condition.
    """
    return F.when(F.col(key).isNotNull(), F.col(key)).alias(key)


def look_up(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that was grouped by the join keys.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits the hot keys.
    """
    return df.join(
        lookup.withColumns({key: force_reshuffle(key) for key in keys}), list(keys), how
    )


def flag_key_exists(
    df: DataFrame, column: str, parent: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether ``column`` matches a key (first column) of ``parent``."""
    parent_keys = parent.select(
        F.col(parent.columns[0]).alias(column), F.lit(True).alias(flag)
    )
    return df.join(parent_keys, column, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def update_rows(
    target: DataFrame, updates: DataFrame, key: str, flag: str | None = None
) -> DataFrame:
    """Apply ``updates``, including null values, to the ``target`` rows with a matching key.

    Unmatched rows are unchanged. ``flag`` names an optional column that marks the matched rows.
    """
    update_columns = [name for name in updates.columns if name != key]
    renamed = updates.select(
        key,
        F.lit(True).alias(_MATCHED),
        *[F.col(name).alias(f"_new_{name}") for name in update_columns],
    )
    matched = F.col(_MATCHED).isNotNull()
    merged = look_up(target, renamed, key).withColumns(
        {
            name: F.when(matched, F.col(f"_new_{name}")).otherwise(F.col(name))
            for name in update_columns
        }
    )
    return merged.select(*target.columns, *([matched.alias(flag)] if flag else []))


def get_updated_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return only the rows that ``update_rows`` would overwrite, with their new values."""
    base_df = target.drop(*[name for name in updates.columns if name != key])
    return look_up(base_df, updates, key, how="inner").select(*target.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def add_to_totals(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the measures in ``deltas`` to ``totals``, returning only the keys in ``deltas``."""
    measures = [field for field in deltas.schema if field.name not in keys]
    old_totals = totals.select(
        *keys, *[F.col(m.name).alias(f"_old_{m.name}") for m in measures]
    )
    sums = [
        (F.zeroifnull(m.name) + F.zeroifnull(f"_old_{m.name}"))
        .cast(m.dataType)
        .alias(m.name)
        for m in measures
    ]
    return deltas.join(old_totals, list(keys), "left").select(*keys, *sums)
