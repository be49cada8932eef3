"""Parse raw JSON rows using a table's declared schema and validate them against its constraints."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.parsing import (
    cast_to_field_type,
    has_json_field,
    get_json_field,
    parse_json_payload,
)
from daybook.functions.text import to_canonical_value
from daybook.operators.constraints import normalise_unique_field
from daybook.operators.joins import flag_key_exists, union_by_name
from daybook.operators.rows import field_default, first_failure
from daybook.schemas import IMPORTED_TABLES, Field, Table
from daybook.sources.folders import materialize
from daybook.sources.tables import Tables

REQUEST_COLUMNS = ("seq", "called_at", "target_table", "payload")


def read_raw_rows(tables: Tables, *targets: Table, copies: bool = False) -> DataFrame:
    """Read load requests for the target tables (default: all), parsing payloads into ``members``.

    ``copies=True`` keeps duplicates, avoiding a payload shuffle for callers that deduplicate later.
    """
    deliveries = tables.deliveries("load_row").select(*REQUEST_COLUMNS)
    if targets:
        deliveries = deliveries.where(
            F.col("target_table").isin([t.name for t in targets])
        )
    return parse_json_payload(
        deliveries if copies else deliveries.distinct(), "payload"
    )


def get_field_text(name: Column | str) -> Column:
    """Return a field's raw string value, or null if the field is missing or null."""
    return get_json_field(F.col("members"), name)


def has_field(name: str) -> Column:
    """Check whether a raw row contains a field, even as an explicit null."""
    return has_json_field(F.col("members"), name)


def get_input_fields(table: Table) -> tuple[Field, ...]:
    """Return the fields that a raw row supplies, excluding the primary key if it is generated."""
    return table.fields if table in IMPORTED_TABLES else table.fields[1:]


def _parse_field_value(field: Field, text: Column) -> Column:
    value = (
        to_canonical_value(text, field.values)
        if field.values
        else cast_to_field_type(text, field)
    )
    if field.default is None:
        return value
    return F.when(has_field(field.name), value).otherwise(field_default(field))


def cast_raw_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Add a typed column for each input field, keeping the raw strings in the ``text`` struct.

    An omitted field takes its default, and an invalid value becomes null.
    """
    fields = get_input_fields(table)
    raw_values = F.struct(
        *[get_field_text(field.name).alias(field.name) for field in fields]
    )
    return raw_df.withColumn("text", raw_values).withColumns(
        {
            field.name: _parse_field_value(field, F.col("text")[field.name])
            for field in fields
        }
    )


def validate_raw_rows(raw_df: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Return the raw rows with typed fields and a rejection ``reason``, which is null if valid.

    Reasons are checked in the order malformed, missing_value, bad_type, bad_enum, bad_reference.
    """
    fields = get_input_fields(table)
    df = cast_raw_rows(raw_df, table)
    is_missing = {field: F.col("text")[field.name].isNull() for field in fields}
    is_invalid = {
        field: ~is_missing[field] & F.col(field.name).isNull() for field in fields
    }
    reason = first_failure(
        malformed=F.col("members").isNull(),
        missing_value=_any_of(
            is_missing[f] for f in fields if f.required or f.name == table.key
        ),
        bad_type=_any_of(is_invalid[f] for f in fields if not f.values),
        bad_enum=_any_of(is_invalid[f] for f in fields if f.values),
    )
    df = df.withColumn("reason", reason).drop("text")
    for field in fields:
        if field.parent:
            df = _reject_unknown_references(df, field, tables[field.parent])
    return df


def reject_duplicates(validated: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Reject rows whose primary key or unique value duplicates a stored or earlier accepted row."""
    for field in get_input_fields(table):
        if field.unique or field.name == table.key:
            validated = _reject_duplicate_values(
                materialize(validated), field, tables[table.name]
            )
    return validated


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their payload and rejection reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        *REQUEST_COLUMNS, "reason"
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _reject_unless(
    df: DataFrame, flag_column: str, field: Field, reason: str
) -> DataFrame:
    is_invalid = F.col(field.name).isNotNull() & ~F.col(flag_column)
    return df.withColumn(
        "reason", F.coalesce("reason", F.when(is_invalid, reason))
    ).drop(flag_column)


def _reject_unknown_references(
    df: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    flagged = flag_key_exists(df, field.name, parent_df, "known")
    return _reject_unless(flagged, "known", field, "bad_reference")


def _reject_duplicate_values(
    df: DataFrame, field: Field, existing_df: DataFrame
) -> DataFrame:
    dedup_key = normalise_unique_field(field).alias("value")
    first_occurrences = (
        union_by_name(
            [
                df.where(F.col("reason").isNull()).select(dedup_key, "seq"),
                existing_df.select(dedup_key),
            ]
        )
        .groupBy("value")
        .agg(
            F.min("seq").alias("seq"), F.bool_or(F.col("seq").isNull()).alias("stored")
        )
        .where(~F.col("stored"))
        .select("seq")
    )
    return _reject_unless(
        flag_key_exists(df, "seq", first_occurrences, "first"),
        "first",
        field,
        "duplicate",
    )
