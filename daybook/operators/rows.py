"""Validate requests and convert the resulting decisions into table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schemas import CALL_TIME, OUTCOMES, Field, Table


def first_failure(**failures: Column) -> Column:
    """Return the name of the first true condition, or null. A null condition is not a failure."""
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in failures.items()]
    )


def validate_requests(requests: DataFrame, **failures: Column) -> DataFrame:
    """Add ``reason`` (the name of the first matching failure condition) and ``accepted``."""
    validated = requests.withColumn("reason", first_failure(**failures))
    return validated.withColumn("accepted", F.col("reason").isNull())


def if_accepted(column: str) -> Column:
    """Return the column's value for accepted rows and null for rejected rows."""
    return F.when(F.col("accepted"), F.col(column)).alias(column)


def field_default(field: Field) -> Column:
    """Return the default value for a field omitted from a new row."""
    if field.default is CALL_TIME:
        return F.col("called_at")
    return F.lit(field.default).cast(field.type)


def conform_to_table(table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the table schema's columns from ``df``, followed by ``extra_columns``.

    Missing columns are filled with their defaults. Nulls in existing columns are preserved.
    """
    input_columns = set(df.columns)
    columns = [
        (
            field.name
            if field.name in input_columns
            else field_default(field).alias(field.name)
        )
        for field in table.fields
    ]
    return df.select(*columns, *extra_columns)


def to_outcome_rows(decisions: DataFrame, new_id: str | None = None) -> DataFrame:
    """Convert decisions to ``outcomes`` rows; ``new_id`` names the inserted row's key column."""
    return conform_to_table(
        OUTCOMES, decisions.withColumnRenamed(new_id, "new_id") if new_id else decisions
    )
