"""Billing jobs. Each bill holds the patient's lifetime treatment cost, not a per-visit cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import fits_decimal_type, coalesce_to_zero, total
from daybook.operators.joins import look_up, union_by_name
from daybook.operators.rows import (
    conform_to_table,
    validate_requests,
    if_accepted,
    to_outcome_rows,
)
from daybook.operators.timeline import assign_ids
from daybook.schemas import BILLING, MONEY, TIME
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

# Response message prefix for a new bill; the amount is appended.
BILL_GENERATED_MESSAGE = "Bill generated with total amount: ₹"


def format_bill_message(amount: Column) -> Column:
    """Format the confirmation message for a bill, or return null if ``amount`` is null."""
    return F.concat(F.lit(BILL_GENERATED_MESSAGE), amount.cast("string"))


def _entries(tables: Tables) -> DataFrame:
    """Validate pending manual bill requests, accepting those with a patient ID and an amount."""
    is_incomplete = F.isnull("patient_id") | F.isnull("amount")
    return validate_requests(
        tables.pending("add_bill"), missing_value=is_incomplete
    ).withColumns(
        {"bill_id": tables.logged_id("billing"), "total_amount": F.col("amount")}
    )


def get_pending_manual_bills(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return valid manual bills from the request log that are not yet in the billing table."""
    return conform_to_table(BILLING, _entries(tables).where("accepted"), *extra_cols)


def get_manual_bill_outcomes(tables: Tables) -> DataFrame:
    """Return the outcomes to record when writing ``get_current_bills`` to the billing table."""
    return to_outcome_rows(
        _entries(tables).withColumn("bill_id", if_accepted("bill_id")), "bill_id"
    )


def get_current_bills(tables: Tables) -> DataFrame:
    """Return the union of the billing table and pending manual bills."""
    return union_by_name([tables.in_full("billing"), get_pending_manual_bills(tables)])


def get_treatment_charges(treatments: DataFrame, tables: Tables) -> DataFrame:
    """Join treatments to stored appointments, even cancelled ones, for patient, doctor and date."""
    return treatments.join(tables["appointments"], "appointment_id")


def compute_lifetime_costs(tables: Tables, *new_charges: DataFrame) -> DataFrame:
    """Sum stored treatment costs and any new charges into ``lifetime_cost`` per treated patient."""
    charge_dfs = (get_treatment_charges(tables["treatments"], tables), *new_charges)
    costs = union_by_name(
        df.select("patient_id", "treatment_cost") for df in charge_dfs
    )
    return costs.groupBy("patient_id").agg(
        total("treatment_cost").alias("lifetime_cost")
    )


def overwrite_bills(bills: DataFrame, costs: DataFrame, how: str = "left") -> DataFrame:
    """Set all bills of the patients in ``costs``, paid or not, to their ``lifetime_cost``.

    ``outcome`` is ``refreshed``, ``overflow`` (the cost does not fit ``MONEY``) or ``untouched``.
    Pass ``how="inner"`` to exclude untouched bills.
    """
    outcome = (
        F.when(F.col("lifetime_cost").isNull(), "untouched")
        .when(fits_decimal_type("lifetime_cost", MONEY), "refreshed")
        .otherwise("overflow")
    )
    amount = F.coalesce(F.col("lifetime_cost").try_cast(MONEY), "total_amount")
    return (
        look_up(
            bills, costs.select("patient_id", "lifetime_cost"), "patient_id", how=how
        )
        .withColumns({"total_amount": amount, "outcome": outcome})
        .select(*bills.columns, "outcome")
    )


def generate_bills(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Generate a Pending bill for the patient's lifetime treatment cost per billing request.

    Writes the new bills and each request's decision. Returns the decisions.
    """
    tables = Backlog(spark, source)
    patient_costs = (
        tables["patients"]
        .select("patient_id", F.lit(True).alias("registered"))
        .join(compute_lifetime_costs(tables), "patient_id", "full")
    )
    requests = look_up(tables.requests("make_bill"), patient_costs, "patient_id")
    validated_requests = validate_requests(
        requests.withColumn("cost", coalesce_to_zero("lifetime_cost")),
        overflow=~fits_decimal_type("cost", MONEY),
        bad_patient=F.col("registered").isNull(),
    )
    amount = F.when(F.col("accepted"), F.col("cost").try_cast(MONEY)).alias(
        "total_amount"
    )
    bills = assign_ids(
        validated_requests.select(
            "seq", "kind", "patient_id", "accepted", "reason", amount
        ),
        ["seq"],
        F.col("accepted"),
        bill_id=tables.last_id("billing"),
    ).withColumn("message", format_bill_message(F.col("total_amount")))
    decisions = bills.select(
        "seq", "patient_id", "accepted", "reason", "bill_id", "total_amount", "message"
    )
    new_bills = bills.where("accepted").withColumn("payment_status", F.lit("Pending"))
    appends = {
        "billing": conform_to_table(BILLING, new_bills),
        "outcomes": to_outcome_rows(bills, "bill_id"),
    }
    return publish(spark, output, Changes({"decisions": decisions}, appends))[
        "decisions"
    ]


def refresh_bills(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str = "2025-06-01",
) -> DataFrame:
    """Update the bills of recently treated patients to their lifetime treatment cost.

    A treatment is recent if its appointment is on or after ``since``. Writes the bills and
    returns them with an ``outcome`` column.
    """
    tables = Tables(spark, source)
    costs = (
        get_treatment_charges(tables["treatments"], tables)
        .groupBy("patient_id")
        .agg(
            total("treatment_cost").alias("lifetime_cost"),
            F.max("appointment_date").alias("last_treated"),
        )
        .where(F.col("last_treated") >= F.lit(since).cast(TIME))
    )
    bills = materialize(overwrite_bills(get_current_bills(tables), costs))
    changes = Changes(
        {"billing": bills.drop("outcome")},
        {"outcomes": get_manual_bill_outcomes(tables)},
    )
    publish(spark, output, changes)
    return bills.select(*BILLING.columns, "outcome")
