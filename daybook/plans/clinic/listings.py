"""Simple operational queries for the clinic's front desk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import coalesce_to_zero
from daybook.operators.timeline import assign_ids
from daybook.plans.clinic import booking
from daybook.plans.clinic.billing import (
    format_bill_message,
    get_treatment_charges,
    get_current_bills,
    get_pending_manual_bills,
    compute_lifetime_costs,
)
from daybook.schemas import BILLING, MONEY
from daybook.sources.tables import Backlog, Source, Tables


def patient_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List patients in address book format."""
    return Tables(spark, source)["patients"].select(
        F.lit("patient").alias("entry_type"),
        F.col("patient_id").alias("entry_id"),
        F.col("patient_name").alias("full_name"),
        F.col("contact_info").alias("contact"),
    )


def appointments_without_slot(spark: SparkSession, source: Source) -> DataFrame:
    """List appointments with a null ``slot_id``."""
    return (
        Tables(spark, source)["appointments"].where(F.isnull("slot_id")).drop("slot_id")
    )


def requested_free_slots(spark: SparkSession, source: Source) -> DataFrame:
    """List free slots that match the doctor and time of at least one booking request."""
    tables = Tables(spark, source)
    requested_slots = booking.get_requested_free_slots(
        tables.deliveries("book", "book_treat"), tables
    )
    return requested_slots.select("slot_id", *booking.SLOT_JOIN_KEYS)


def first_free_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lowest free ``slot_id`` per doctor and time, which is the next to be booked."""
    available_slots = booking.free_slots(Tables(spark, source)["slots"])
    return available_slots.groupBy("doctor_id", "slot_time").agg(
        F.min("slot_id").alias("slot_id")
    )


def booked_treatments(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the treatments that bookings would add, each linked to its new appointment."""
    tables = Backlog(spark, source)
    bookings = booking.decide_bookings(tables.requests("book_treat"), tables)
    return booking.build_new_treatments(
        booking.assign_appointment_ids(bookings, tables), tables
    )


def patient_charges(spark: SparkSession, source: Source) -> DataFrame:
    """List each treatment of a stored appointment with the patient who is charged for it."""
    tables = Tables(spark, source)
    return get_treatment_charges(tables["treatments"], tables).select(
        "treatment_id", "appointment_id", "patient_id", "treatment_cost"
    )


def patient_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's lifetime treatment cost, or 0.00 if they have no treatments."""
    tables = Tables(spark, source)
    costs = tables["patients"].join(
        compute_lifetime_costs(tables), "patient_id", "left"
    )
    return costs.select(
        "patient_id", coalesce_to_zero("lifetime_cost").alias("lifetime_cost")
    )


def costliest_patients(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top ``k`` patients by lifetime treatment cost, breaking ties by lowest ID."""
    return (
        patient_costs(spark, source)
        .orderBy(F.desc("lifetime_cost"), "patient_id")
        .limit(k)
    )


def billable_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's billable amount, or null if it overflows ``MONEY``."""
    amount = F.col("lifetime_cost").try_cast(MONEY)
    return patient_costs(spark, source).select(
        "patient_id", amount.alias("total_amount")
    )


def bill_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the bill confirmation message for each billable patient."""
    billable_patients = billable_costs(spark, source).dropna()
    return billable_patients.select(
        "patient_id", format_bill_message(F.col("total_amount")).alias("message")
    )


def patient_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Left join patients to their bills; a patient with no bills appears once."""
    tables = Tables(spark, source)
    patients = tables["patients"].select("patient_id", "patient_name")
    return patients.join(
        get_current_bills(tables).select(BILLING.columns), "patient_id", "left"
    )


def numbered_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Assign gapless IDs to pending manual bills in ``seq`` order, after the last stored ID."""
    tables = Tables(spark, source)
    bills = get_pending_manual_bills(tables, "seq").drop("bill_id")
    bills_with_ids = assign_ids(bills, ["seq"], bill_id=tables.last_id("billing"))
    return bills_with_ids.select("seq", *BILLING.columns)
