"""Quarantine invalid requests before a run and compute control totals for reconciliation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import line_value, total
from daybook.functions.ratings import bad_rating
from daybook.operators.constraints import ForeignKey, find_foreign_key_violations
from daybook.operators.joins import flag_key_exists, force_reshuffle, union_by_name
from daybook.operators.rows import validate_requests
from daybook.plans.quality.checks import build_request_enum_checks
from daybook.schemas import ARGUMENTS, PART_KIND, REQUESTS
from daybook.sources.folders import stage
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Source, Tables

# Maps each argument to the request kinds that require it.
REQUIRED_FOR = {
    "patient_id": ("book", "book_treat", "make_bill", "add_bill"),
    "doctor_id": ("book", "book_treat"),
    "slot_time": ("book", "book_treat"),
    "treatment_type_id": ("book_treat",),
    "treatment_cost": ("book_treat",),
    "amount": ("add_bill",),
}


def route_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the full request log against rules that need no slot, stock or purchase state.

    Writes valid rows to ``requests``, partitioned by kind, and invalid rows to ``quarantine``
    with their first failing rule. Returns each request's accepted flag and rejection reason.
    """
    tables = Tables(spark, source)
    requests, kind = tables["requests"], F.col("kind")
    foreign_keys = [
        ForeignKey(REQUESTS, requests, f.name) for f in REQUESTS.fields if f.parent
    ]
    orphan_ids = stage(
        find_foreign_key_violations(foreign_keys, tables).select("row_id").distinct()
    )
    null_checks = [
        kind.isin(*kinds) & F.isnull(name) for name, kinds in REQUIRED_FOR.items()
    ]
    validated = validate_requests(
        flag_key_exists(requests, "seq", orphan_ids, "dangling"),
        missing_value=reduce(operator.or_, null_checks),
        bad_enum=reduce(operator.or_, build_request_enum_checks().values()),
        bad_rating=(kind == "add_review") & bad_rating(),
        bad_reference=F.col("dangling"),
    ).withColumn("seq", force_reshuffle("seq"))
    valid_df = validated.where("accepted").select(REQUESTS.columns).distinct()
    partition_value = F.when(kind.isin(*ARGUMENTS), kind).otherwise("other")
    outputs = {
        "requests": valid_df.withColumn(PART_KIND, partition_value),
        "quarantine": validated.where("NOT accepted")
        .select(*REQUESTS.columns, "reason")
        .distinct(),
    }
    published = publish(spark, output, Changes(whole=outputs))
    return union_by_name(published[name] for name in outputs).select(
        "seq", "kind", F.isnull("reason").alias("accepted"), "reason"
    )


def _compute_control_total(measure: str, df: DataFrame, value: Column) -> DataFrame:
    return df.agg(
        F.lit(measure).alias("measure"),
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        total(value).alias("total"),
    )


def control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum all treatments, order lines, bills and payments without validating them."""
    tables = Tables(spark, source)
    amount = F.col("amount")
    measures = [
        ("treatment_cost", tables["treatments"], F.col("treatment_cost")),
        ("line_value", tables["order_items"], line_value()),
        ("billed", tables.requests("add_bill", columns=["amount"]), amount),
        ("paid", tables.requests("add_payment", columns=["amount"]), amount),
    ]
    return union_by_name(_compute_control_total(*measure) for measure in measures)
