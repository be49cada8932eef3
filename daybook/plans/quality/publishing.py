"""Publish a domain's tables, quarantining rows that violate a declared constraint.

A row's quarantine reason is the first rule it fails: ``missing_value``, ``too_long``,
``bad_enum``, ``bad_rating``, ``bad_reference`` (a parent does not exist), ``withheld_parent``
(a parent is quarantined) or ``duplicate`` (a published row with a lower ID has the same value
in a unique column). Parent tables are validated first so quarantining cascades to dependent rows.

For job-generated tables, pending requests are appended as rows without request-level validation.
"""

from collections.abc import Mapping
from functools import partial, reduce
from graphlib import TopologicalSorter
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.money import COMMISSION_RATE
from daybook.functions.ratings import bad_rating
from daybook.functions.text import is_not_one_of
from daybook.operators.constraints import (
    normalise_unique_field,
    find_duplicate_key_rows,
)
from daybook.operators.joins import flag_key_exists, union_by_name
from daybook.operators.rows import (
    conform_to_table,
    first_failure,
    if_accepted,
    to_outcome_rows,
)
from daybook.plans.marketplace.audit import (
    build_order_entries,
    filter_unlogged_requests,
)
from daybook.plans.marketplace.commissions import (
    get_requests_with_sales,
    build_amount_columns,
)
from daybook.schemas import Table
from daybook.session import run_concurrently
from daybook.sources.folders import stage, stage_with_subset, unsorted_writes
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables


class ValidationResults(NamedTuple):
    """``row_id`` and ``reason`` for all rows (``rows``) and for failed rows only (``withheld``)."""

    rows: DataFrame
    withheld: DataFrame


def publish_clinic_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the seven clinic tables, excluding invalid rows and their dependents.

    Excluded rows go to ``quarantine_<table>``. Returns each row's reason (null if published).
    """
    tables, pending = Backlog(spark, source), {}
    if "requests" in tables:
        pending["billing"] = tables.requests("add_bill").withColumnRenamed(
            "amount", "total_amount"
        )
    return _publish_domain(tables, "clinic", pending, output)


def publish_marketplace_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the nine marketplace tables, excluding invalid rows and their dependents.

    Excluded rows go to ``quarantine_<table>``. Returns each row's reason (null if published).
    """
    tables, pending = Backlog(spark, source), {}
    if "requests" in tables:
        pending = {
            "payments": tables.requests("add_payment").where(F.isnull("order_seq")),
            "reviews": tables.with_long_text(
                tables.requests("add_review"), "add_review"
            ),
            "commissions": get_requests_with_sales(tables).withColumns(
                build_amount_columns(COMMISSION_RATE)
            ),
            "audit_log": build_order_entries(
                filter_unlogged_requests(tables.requests("place_order"), tables)
            ),
        }
    return _publish_domain(tables, "marketplace", pending, output)


def _publish_domain(
    tables: Tables, domain: str, pending: Mapping[str, DataFrame], output: str | None
) -> DataFrame:
    def stage_with_ids(name: str) -> DataFrame:
        return stage(
            pending[name].withColumn(schemas.TABLES[name].key, tables.logged_id(name))
        )

    staged = run_concurrently(
        tables.spark, *[partial(stage_with_ids, name) for name in pending]
    )
    requests = dict(zip(pending, staged))
    table_defs = {}
    dfs = {}
    for table in schemas.DOMAINS[domain]:
        extra_fields = tables.added_fields(table)
        table_defs[table.name], dfs[table.name] = table.extended(
            *extra_fields
        ), tables.read(table, *extra_fields)
    for name, pending_df in requests.items():
        dfs[name] = union_by_name(
            [dfs[name], conform_to_table(schemas.TABLES[name], pending_df, "seq")]
        )
    with unsorted_writes(tables.spark):
        results = _validate_in_dependency_order(tables, table_defs, dfs)

    changes = Changes()
    for name, table in table_defs.items():
        quarantined = results[name].withheld.withColumnRenamed("row_id", table.key)
        changes.whole[name] = dfs[name].join(quarantined, table.key, "left_anti")
        changes.whole[f"quarantine_{name}"] = dfs[name].join(quarantined, table.key)
    # Audit entries have no kind column because they do not decide their order request's outcome.
    if outcome_tables := [
        name for name in requests if "kind" in requests[name].columns
    ]:
        changes.added["outcomes"] = union_by_name(
            _build_outcomes(requests[name], table_defs[name].key, results[name].rows)
            for name in outcome_tables
        )
    publish(tables.spark, output, changes)
    return union_by_name(
        results[name].rows.select(F.lit(name).alias("table_name"), "*")
        for name in table_defs
    )


def _validate_in_dependency_order(
    tables: Tables, table_defs: Mapping[str, Table], dfs: Mapping[str, DataFrame]
) -> dict[str, ValidationResults]:
    """Return validation results by table name, validating independent tables concurrently."""
    results = {}

    def validate(name: str) -> ValidationResults:
        if name in table_defs:
            return _validate_table(table_defs[name], dfs[name], results)
        keys = tables[name].select(F.col(schemas.TABLES[name].key).alias("row_id"))
        valid_df = keys.withColumn("reason", F.lit(None).cast("string"))
        return ValidationResults(valid_df, valid_df.limit(0))

    sorter = TopologicalSorter(
        {
            name: {f.parent for f in table.fields if f.parent}
            for name, table in table_defs.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        results |= zip(
            ready,
            run_concurrently(tables.spark, *[partial(validate, n) for n in ready]),
        )
        sorter.done(*ready)
    return results


def _validate_table(
    table: Table, df: DataFrame, parent_results: Mapping[str, ValidationResults]
) -> ValidationResults:
    fields = table.fields
    foreign_keys = [field for field in fields if field.parent]
    value_error = first_failure(
        missing_value=_any_of([F.isnull(f.name) for f in fields if f.required]),
        too_long=_any_of([F.length(f.name) > f.length for f in fields if f.length]),
        bad_enum=_any_of(
            [is_not_one_of(F.col(f.name), f.values) for f in fields if f.values]
        ),
        bad_rating=_any_of([bad_rating()] if table.name == "reviews" else []),
    )
    unique_columns = {
        f"unique_{field.name}": normalise_unique_field(field)
        for field in fields
        if field.unique
    }
    checked = df.withColumns(unique_columns).select(
        F.col(table.key).alias("row_id"),
        value_error.alias("own_fault"),
        *[field.name for field in foreign_keys],
        *unique_columns,
    )
    for field in foreign_keys:
        is_quarantined = F.isnotnull("reason").alias(f"withheld_{field.name}")
        parent = parent_results[field.parent].rows.select(
            F.col("row_id").alias(field.name), is_quarantined
        )
        checked = checked.join(parent, field.name, "left")
    references = [
        (F.col(field.name), F.col(f"withheld_{field.name}")) for field in foreign_keys
    ]
    reference_error = first_failure(
        bad_reference=_any_of(
            [
                key.isNotNull() & is_quarantined.isNull()
                for key, is_quarantined in references
            ]
        ),
        withheld_parent=_any_of([is_quarantined for _, is_quarantined in references]),
    )
    reason = F.coalesce("own_fault", reference_error).alias("reason")
    validated = checked.select("row_id", reason, *unique_columns)
    for column in unique_columns:
        validated = stage(validated)
        duplicates = find_duplicate_key_rows(
            validated.where(F.isnull("reason")), column
        )
        flagged = flag_key_exists(validated, "row_id", duplicates, "repeated")
        reason = F.coalesce("reason", F.when(F.col("repeated"), "duplicate"))
        validated = flagged.withColumn("reason", reason).drop("repeated")
    return ValidationResults(
        *stage_with_subset(validated.select("row_id", "reason"), F.isnotnull("reason"))
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _build_outcomes(requests: DataFrame, key: str, results: DataFrame) -> DataFrame:
    validated = requests.select("seq", "kind", F.col(key).alias("row_id")).join(
        results, "row_id"
    )
    outcomes = validated.withColumn("accepted", F.isnull("reason"))
    return to_outcome_rows(
        outcomes.withColumn("row_id", if_accepted("row_id")), "row_id"
    )
