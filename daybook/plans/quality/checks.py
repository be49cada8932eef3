"""Read-only data quality checks, one per constraint type. Each returns one row per violation."""

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.parsing import (
    cast_to_field_type,
    last_field_index,
    cast_error_reason,
)
from daybook.functions.ratings import bad_rating
from daybook.functions.text import is_not_one_of
from daybook.operators.constraints import (
    VIOLATION_COLUMNS,
    ForeignKey,
    find_duplicate_key_rows,
    find_foreign_key_violations,
    repeats,
    find_violations,
)
from daybook.operators.joins import flag_key_exists, union_by_name
from daybook.operators.rows import first_failure
from daybook.plans.loading.raw_rows import (
    get_input_fields,
    read_raw_rows,
    get_field_text,
)
from daybook.schemas import REQUESTS, STORED_TABLES
from daybook.session import run_concurrently
from daybook.sources.folders import materialize
from daybook.sources.tables import Source, Tables

# Request kinds that insert a row. Their arguments must satisfy the target table's constraints.
TARGET_TABLE_BY_KIND = {
    "add_bill": schemas.BILLING,
    "add_payment": schemas.PAYMENTS,
    "add_review": schemas.REVIEWS,
    "calculate_commission": schemas.COMMISSIONS,
}


def _list_available_tables(tables: Tables) -> list[schemas.Table]:
    """Return the stored tables and any job-generated tables present in the source."""
    return [
        table for table in schemas.DOMAIN_TABLES if table.stored or table.name in tables
    ]


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed payloads and missing or null required values in raw rows."""
    constrained_tables = [
        t for t in schemas.LOADED_TABLES if any(field.required for field in t.fields)
    ]
    tables_by_field = defaultdict(list)
    for table in constrained_tables:
        for field in table.fields:
            if field.required:
                tables_by_field[field.name].append(table.name)
    target = F.col("target_table")
    is_parsed = F.col("members").isNotNull()
    rules = {"payload": F.when(~is_parsed, "malformed")} | {
        name: F.when(
            is_parsed & target.isin(table_names) & get_field_text(name).isNull(),
            "not_null",
        )
        for name, table_names in tables_by_field.items()
    }
    raw_df = read_raw_rows(Tables(spark, source), *constrained_tables, copies=True)
    return find_violations(raw_df, target, "seq", rules).distinct()


def check_type_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw values in any table that are too long, overflow their type or cannot be parsed."""
    fields = {
        f.name: f for table in schemas.LOADED_TABLES for f in get_input_fields(table)
    }
    names_by_spec = defaultdict(list)
    for name, field in fields.items():
        spec = schemas.Field("text", field.type, length=field.length)
        names_by_spec[spec].append(name)
    name, text = F.col("column_name"), F.col("text")
    rule = F.coalesce(
        *[
            F.when(name.isin(names), cast_error_reason(text, spec))
            for spec, names in names_by_spec.items()
        ]
    )
    return (
        read_raw_rows(Tables(spark, source), copies=True)
        .select("*", F.posexplode("members").alias("place", "column_name", "text"))
        .where(F.col("place") == last_field_index(F.col("members"), name))
        .select("target_table", "seq", rule, name)
        .toDF(*VIOLATION_COLUMNS)
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find imported rows whose key is null, invalid, already stored or used by an earlier row."""
    tables = Tables(spark, source)
    imported = schemas.IMPORTED_TABLES
    key_name = F.coalesce(
        *[F.when(F.col("target_table") == t.name, t.key) for t in imported]
    )
    parsed_keys = read_raw_rows(tables, *imported, copies=True).select(
        F.col("target_table").alias("table_name"),
        F.col("seq").alias("row_id"),
        key_name.alias("column_name"),
        cast_to_field_type(
            get_field_text(key_name), schemas.Field("key", schemas.ID)
        ).alias("key"),
    )
    incoming_keys = materialize(parsed_keys.distinct())
    existing_keys = union_by_name(
        tables[t.name]
        .select(F.lit(t.name), t.key, F.lit(True))
        .toDF("table_name", "key", "stored")
        for t in imported
    )
    duplicate_ids = find_duplicate_key_rows(incoming_keys, "table_name", "key").select(
        "row_id"
    )
    rule = first_failure(
        null_key=F.isnull("key"), stored_key=F.col("stored"), repeated_key=F.col("late")
    )
    return (
        flag_key_exists(incoming_keys, "row_id", duplicate_ids, "late")
        .join(existing_keys, ["table_name", "key"], "left")
        .withColumn("rule", rule)
        .select(*VIOLATION_COLUMNS)
        .where(F.col("rule").isNotNull())
    )


def check_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored rows with a duplicate treatment name, email address or vendor owner."""
    tables = Tables(spark, source)
    return union_by_name(
        repeats(tables[table.name], table, field)
        for table in STORED_TABLES
        for field in table.fields
        if field.unique
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys in tables and in requests that insert rows.

    Job-generated tables and columns added by schema evolution are checked once they exist.
    """
    tables = Tables(spark, source)
    available = _list_available_tables(tables)
    added_fields = run_concurrently(
        spark, *[partial(tables.added_fields, table) for table in available]
    )
    foreign_keys = [
        ForeignKey(
            table.extended(*extra_fields), tables.read(table, *extra_fields), field.name
        )
        for table, extra_fields in zip(available, added_fields)
        for field in (*table.fields, *extra_fields)
        if field.parent
    ] + [
        ForeignKey(REQUESTS, tables.deliveries(kind), field.name)
        for kind, table in TARGET_TABLE_BY_KIND.items()
        for field in table.fields
        if field.parent
    ]
    return find_foreign_key_violations(foreign_keys, tables).distinct()


def build_request_enum_checks() -> dict[str, Column]:
    """Map each request enum column to a predicate matching values its target table disallows."""
    conditions = {}
    for kind, table in TARGET_TABLE_BY_KIND.items():
        for field in table.fields:
            if field.values:
                is_invalid = (F.col("kind") == kind) & is_not_one_of(
                    F.col(field.name), field.values
                )
                conditions[field.name] = (
                    conditions.get(field.name, F.lit(False)) | is_invalid
                )
    return conditions


def check_enum_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find genders, roles, statuses and payment methods outside their allowed values."""
    tables = Tables(spark, source)

    def find_enum_violations(
        df: DataFrame, table: schemas.Table, conditions: dict[str, Column]
    ) -> DataFrame:
        rules = {
            name: F.when(is_invalid, "enum") for name, is_invalid in conditions.items()
        }
        return find_violations(df, F.lit(table.name), table.key, rules)

    table_violations = [
        find_enum_violations(
            tables[table.name],
            table,
            {field.name: is_not_one_of(F.col(field.name), field.values)},
        )
        for table in _list_available_tables(tables)
        for field in table.fields
        if field.values
    ]
    request_violations = find_enum_violations(
        tables.deliveries(*TARGET_TABLE_BY_KIND), REQUESTS, build_request_enum_checks()
    )
    return union_by_name([*table_violations, request_violations.distinct()])


def check_rating_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range ratings in submitted or stored reviews, including those by non-buyers."""
    tables = Tables(spark, source)
    rules = {"rating": F.lit("range")}
    submitted = (
        tables.deliveries("add_review").where(bad_rating()).select("seq").distinct()
    )
    stored = tables["reviews"].where(bad_rating())
    return union_by_name(
        find_violations(df, F.lit(table.name), table.key, rules)
        for table, df in [(REQUESTS, submitted), (schemas.REVIEWS, stored)]
    )
