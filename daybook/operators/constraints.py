"""Find rows that violate declared constraints.

Every check returns one row per violation: ``table_name``, ``row_id``, ``rule``, ``column_name``.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import fold_case_and_accents
from daybook.operators.joins import look_up, union_by_name
from daybook.schemas import TABLES, Field, Table
from daybook.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "row_id", "rule", "column_name")


class ForeignKey(NamedTuple):
    """A foreign key column and the rows to validate against its parent table."""

    table: Table
    rows: DataFrame
    column: str


def find_violations(
    df: DataFrame, table_name: Column, row_id: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Validate columns in one pass. ``rules`` maps each column to its violated rule or null."""
    checks = [
        F.struct(rule.alias("rule"), F.lit(column).alias("column_name"))
        for column, rule in rules.items()
    ]
    return df.select(
        table_name.alias("table_name"),
        F.col(row_id).alias("row_id"),
        F.inline(F.array(*checks)),
    ).where(F.col("rule").isNotNull())


def normalise_unique_field(field: Field) -> Column:
    """Normalise a unique field for comparison, making strings case- and accent-insensitive."""
    value = F.col(field.name)
    return fold_case_and_accents(value) if field.type == "string" else value


def find_duplicate_key_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose ``keys`` also occur with a lower ``row_id``. Null keys are ignored."""
    duplicate_keys = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    duplicates = look_up(df, duplicate_keys, *keys, how="inner")
    return duplicates.where(F.col("row_id") > F.col("first_id")).select(*df.columns)


def repeats(df: DataFrame, table: Table, field: Field) -> DataFrame:
    """Return unique violations: all rows sharing a value except the one with the lowest key."""
    values = df.select(
        F.col(table.key).alias("row_id"), normalise_unique_field(field).alias("value")
    )
    duplicates = find_duplicate_key_rows(values, "value")
    return find_violations(
        duplicates, F.lit(table.name), "row_id", {field.name: F.lit("unique")}
    )


def find_foreign_key_violations(
    foreign_keys: Iterable[ForeignKey], tables: Tables
) -> DataFrame:
    """Return foreign key violations, ignoring nulls. Each parent table is read only once."""
    references_by_parent = defaultdict(list)
    for table, df, column in foreign_keys:
        references_by_parent[table[column].parent].append(
            df.where(F.col(column).isNotNull()).select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_id"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            )
        )
    unmatched = union_by_name(
        union_by_name(references).join(
            tables[parent].select(TABLES[parent].key).toDF("value"), "value", "anti"
        )
        for parent, references in references_by_parent.items()
    )
    return unmatched.withColumn("rule", F.lit("foreign_key")).select(*VIOLATION_COLUMNS)
