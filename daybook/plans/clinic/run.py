"""End-to-end clinic pipeline: applies all booking and billing requests in sequence order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import coalesce_to_zero
from daybook.operators.joins import look_up, union_by_name
from daybook.operators.rows import conform_to_table, validate_requests, to_outcome_rows
from daybook.operators.timeline import Timeline, assign_ids
from daybook.plans.clinic import booking, reports
from daybook.plans.clinic.billing import format_bill_message, compute_lifetime_costs
from daybook.plans.increments import IncrementalJob
from daybook.schemas import (
    APPOINTMENTS,
    BILLING,
    DOMAINS,
    ID,
    MONEY,
    SLOTS,
    TOTAL,
    Field,
)
from daybook.session import run_concurrently
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

BOOKING_KINDS = ("book", "book_treat")
BILLING_KINDS = ("make_bill", "add_bill")

# Appointments schema plus the seq of the originating request (null for pre-existing rows).
TRACED_APPOINTMENTS = APPOINTMENTS.extended(Field("seq", ID))
# Billing schema plus the seq of the originating request, the initial amount and the refresh count.
TRACED_BILLS = BILLING.extended(
    Field("seq", ID), Field("issued_amount", MONEY), Field("refresh_count", "bigint")
)


def clinic_run(
    spark: SparkSession, source: Source, output: str | None = None, doctor_id: int = 1
) -> DataFrame:
    """Apply all booking and billing requests, and return bookings and billing per patient.

    Writes the seven clinic tables and each request's outcome. Under ``reports`` it writes the
    appointment details, billing per patient and the treatments given by ``doctor_id``.
    """
    tables = Backlog(spark, source)
    (bookings, treatments, account_events), initial_tables = run_concurrently(
        spark,
        lambda: _process_requests(tables),
        lambda: {table.name: tables.in_full(table) for table in DOMAINS["clinic"]},
    )
    final_tables = initial_tables | {
        "slots": booking.book_slots(initial_tables["slots"], bookings),
        "appointments": union_by_name(
            [initial_tables["appointments"], booking.new_appointments(bookings)]
        ),
        "treatments": union_by_name([initial_tables["treatments"], treatments]),
        "billing": _build_final_bills(initial_tables["billing"], account_events),
        "outcomes": tables["outcomes"].union(_build_outcomes(bookings, account_events)),
    }
    folder = publish(spark, output, Changes(whole=final_tables)).folder

    published_tables = Tables(spark, folder)
    booking_counts = bookings.where("accepted").groupBy("patient_id").count()
    patient_summary = (
        reports.compute_bill_totals(
            published_tables["patients"], published_tables["billing"]
        )
        .join(booking_counts, "patient_id", "left")
        .withColumn("new_appointments", F.zeroifnull("count"))
        .select(
            "patient_id",
            "patient_name",
            "new_appointments",
            "bill_count",
            "total_billing",
        )
    )
    final_reports = {
        "appointment_details": reports.appointment_details(spark, folder),
        "billing_per_patient": patient_summary,
        "treatments_by_doctor": reports.treatments_by_doctor(spark, folder, doctor_id),
    }
    return publish(spark, f"{folder}/reports", Changes(whole=final_reports))[
        "billing_per_patient"
    ]


def _process_requests(tables: Backlog) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the booking decisions, new treatments and patient account events."""
    decisions = booking.decide_bookings(tables.requests(*BOOKING_KINDS), tables)
    bookings = booking.assign_appointment_ids(decisions, tables)
    treatments, account_events = run_concurrently(
        tables.spark,
        lambda: booking.build_new_treatments(bookings, tables),
        lambda: _process_billing_events(bookings, tables),
    )
    return bookings, treatments, account_events


def _process_billing_events(bookings: DataFrame, tables: Tables) -> DataFrame:
    """Return billing requests and new treatments, with the patient's running total as ``due``.

    ``due`` is null when the total overflows ``MONEY``. Accepted billing requests get a
    ``bill_id`` and the bill's initial ``total_amount``.
    """
    treatment_bookings = bookings.where(
        F.col("accepted") & booking.is_treatment_requested()
    )
    events = union_by_name(
        [
            tables.requests(*BILLING_KINDS),
            treatment_bookings.select("seq", "kind", "patient_id", "treatment_cost"),
        ]
    )
    accounts = (
        tables["patients"]
        .join(compute_lifetime_costs(tables), "patient_id", "left")
        .select("patient_id", coalesce_to_zero("lifetime_cost").alias("stored_cost"))
    )
    is_generated_bill = F.col("kind") == "make_bill"
    events_with_totals = (
        Timeline.of(look_up(events, accounts, "patient_id"), ["patient_id"], ["seq"])
        .running_sums(new_cost=F.col("treatment_cost").cast(TOTAL))
        .withColumn("due", (F.col("stored_cost") + F.col("new_cost")).try_cast(MONEY))
        .withColumn(
            "total_amount",
            F.when(is_generated_bill, F.col("due")).otherwise(F.col("amount")),
        )
    )
    decisions = validate_requests(
        events_with_totals,
        bad_patient=F.col("stored_cost").isNull(),
        overflow=is_generated_bill & F.col("due").isNull(),
        missing_value=F.col("total_amount").isNull(),
    ).withColumn(
        "message", F.when(is_generated_bill, format_bill_message(F.col("due")))
    )
    return assign_ids(
        decisions.drop("amount", "treatment_cost", "stored_cost", "new_cost"),
        ["seq"],
        F.col("accepted") & ~booking.is_treatment_requested(),
        bill_id=tables.last_id("billing"),
    )


def _triggers_bill_refresh() -> Column:
    """Return a predicate for treatment events whose running total does not overflow ``MONEY``."""
    return booking.is_treatment_requested() & F.col("due").isNotNull()


def _build_new_bills(account_events: DataFrame) -> DataFrame:
    status = F.when(F.col("kind") == "make_bill", "Pending").otherwise(
        F.col("payment_status")
    )
    return account_events.where(F.col("bill_id").isNotNull()).withColumn(
        "payment_status", status
    )


def _apply_bill_refreshes(bills: DataFrame, account_events: DataFrame) -> DataFrame:
    """Update each bill to the patient's total at the latest refresh after ``_raised_at``.

    A null ``_raised_at`` means the bill predates all events. ``_refreshes`` counts the patient's
    treatments that trigger a refresh, and is null if there are none.
    """
    refreshes = (
        account_events.where(_triggers_bill_refresh())
        .groupBy("patient_id")
        .agg(
            F.max("seq").alias("_refreshed_at"),
            F.max_by("due", "seq").alias("_due"),
            F.count("*").alias("_refreshes"),
        )
    )
    needs_refresh = F.isnull("_raised_at") | (
        F.col("_raised_at") < F.col("_refreshed_at")
    )
    return (
        look_up(bills, refreshes, "patient_id")
        .withColumn(
            "total_amount",
            F.coalesce(F.when(needs_refresh, F.col("_due")), "total_amount"),
        )
        .select(*bills.columns, "_refreshes")
    )


def _build_final_bills(billing: DataFrame, account_events: DataFrame) -> DataFrame:
    """Return the full billing table after applying the account events."""
    new_bills = _build_new_bills(account_events).withColumnRenamed("seq", "_raised_at")
    bills = union_by_name([billing, conform_to_table(BILLING, new_bills, "_raised_at")])
    return _apply_bill_refreshes(bills, account_events).drop("_raised_at", "_refreshes")


def _get_changed_bills(account_events: DataFrame, tables: Tables) -> DataFrame:
    """Return the bills inserted or updated by the account events, with their audit columns."""
    events_with_counts = Timeline.of(
        account_events, ["patient_id"], ["seq"]
    ).running_sums(missed=_triggers_bill_refresh().cast("int"))
    # Subtract the refreshes that precede a new bill, since the patient's full count is added below.
    new_bills = _build_new_bills(events_with_counts).withColumns(
        {
            "issued_amount": F.col("total_amount"),
            "refresh_count": -F.col("missed"),
            "_raised_at": F.col("seq"),
        }
    )
    bills = union_by_name(
        [
            tables.read(TRACED_BILLS),
            conform_to_table(TRACED_BILLS, new_bills, "_raised_at"),
        ]
    )
    issued_bills = bills.withColumn(
        "issued_amount", F.coalesce("issued_amount", "total_amount")
    )
    return (
        _apply_bill_refreshes(issued_bills, account_events)
        .where(F.col("_raised_at").isNotNull() | F.col("_refreshes").isNotNull())
        .withColumn(
            "refresh_count", F.zeroifnull("refresh_count") + F.zeroifnull("_refreshes")
        )
        .select(TRACED_BILLS.columns)
    )


def _build_outcomes(bookings: DataFrame, account_events: DataFrame) -> DataFrame:
    bill_requests = account_events.where(~booking.is_treatment_requested())
    return to_outcome_rows(bookings, "appointment_id").union(
        to_outcome_rows(bill_requests, "bill_id")
    )


def _compute_changes(tables: Backlog) -> Changes:
    bookings, treatments, account_events = _process_requests(tables)
    return Changes(
        updated={
            SLOTS: booking.get_newly_booked_slots(bookings),
            TRACED_BILLS: _get_changed_bills(account_events, tables),
        },
        added={
            "appointments": booking.new_appointments(bookings, "seq"),
            "treatments": treatments,
            "outcomes": _build_outcomes(bookings, account_events),
        },
    )


def booking_increments(
    spark: SparkSession, source: Source, output: str | None
) -> IncrementalJob:
    """Create the incremental job that processes bookings and refreshes existing bills."""
    return IncrementalJob(spark, source, output, BOOKING_KINDS, _compute_changes)


def clinic_increments(
    spark: SparkSession, source: Source, output: str | None
) -> IncrementalJob:
    """Create the incremental job that processes all booking and billing requests."""
    return IncrementalJob(
        spark, source, output, (*BOOKING_KINDS, *BILLING_KINDS), _compute_changes
    )


def clinic_catch_up(
    spark: SparkSession, source: Source, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Apply booking and billing requests not yet committed to ``output``, and return all bills.

    The resulting tables match those of a single full run. Each bill includes the ``seq`` of its
    originating request, its initial amount and the number of times treatments have refreshed it.
    """
    job = clinic_increments(spark, source, output)
    job.run(increments)
    history_columns = [
        "payment_status",
        "issued_amount",
        "total_amount",
        "refresh_count",
    ]
    return (
        job.tables()
        .read(TRACED_BILLS)
        .select("bill_id", "seq", "patient_id", *history_columns)
    )


def clinic_resume(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process bookings with a simulated mid-increment crash and restart; return all appointments."""
    job = booking_increments(spark, source, output)
    job.run_with_a_stop()
    return job.tables().read(TRACED_APPOINTMENTS)
