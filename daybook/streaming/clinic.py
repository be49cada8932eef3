"""Clinic streaming jobs for slot booking and incremental billing updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.money import fits_decimal_type, total
from daybook.operators.joins import add_to_totals
from daybook.operators.rows import to_outcome_rows
from daybook.plans.clinic import booking
from daybook.plans.clinic.billing import (
    get_current_bills,
    get_manual_bill_outcomes,
    overwrite_bills,
)
from daybook.schemas import ID, MONEY, TOTAL, Field, Table
from daybook.sources.folders import materialize
from daybook.sources.output import Changes
from daybook.sources.tables import Source, Tables
from daybook.streaming.job import StreamJob, deduplicate_requests, filter_to_key_range

BOOKING_DECISIONS = Table(
    "booking_decisions",
    Field("seq", ID),
    Field("accepted", "boolean"),
    Field("reason"),
    Field("slot_id", ID),
)
PATIENT_TOTALS = Table(
    "patient_totals",
    Field("patient_id", ID),
    Field("treatment_count", "bigint"),
    Field("lifetime_cost", TOTAL),
)
# Bills with their originally entered amount, the fallback when a total overflows the money type.
RUNNING_BILLS = schemas.BILLING.extended(Field("entered_amount", MONEY))


def _process_booking_batch(batch: DataFrame, tables: Tables) -> Changes:
    requests = deduplicate_requests(batch, tables["outcomes"])
    decisions = booking.decide_bookings(requests, tables, order=("received_at", "seq"))
    bookings = booking.assign_appointment_ids(decisions, tables)
    return Changes(
        added={
            BOOKING_DECISIONS.name: bookings.select(BOOKING_DECISIONS.columns),
            "appointments": booking.new_appointments(bookings),
            "outcomes": to_outcome_rows(bookings, "appointment_id"),
        },
        updated={schemas.SLOTS: booking.get_newly_booked_slots(bookings)},
    )


SLOT_BOOKING = StreamJob(
    schemas.REQUESTS,
    _process_booking_batch,
    kinds=("book",),
    columns=("seq", "kind", "received_at", *schemas.ARGUMENTS["book"]),
)


def stream_slot_booking(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Allocate slots to ``book`` requests in arrival order and return the decisions.

    Decisions are final, so a late-arriving request can only get a slot that is still available.
    Appointment IDs are assigned per micro-batch.
    """
    return SLOT_BOOKING.replay(spark, source, output, deliveries).read(
        BOOKING_DECISIONS
    )


def _initialize_billing(tables: Tables) -> Changes:
    bills = get_current_bills(tables).withColumn(
        "entered_amount", F.col("total_amount")
    )
    return Changes(
        whole={RUNNING_BILLS.name: bills},
        added={"outcomes": get_manual_bill_outcomes(tables)},
    )


def _update_bill_totals(batch: DataFrame, tables: Tables) -> Changes:
    batch_totals = (
        batch.join(
            filter_to_key_range(tables["appointments"], batch, "appointment_id"),
            "appointment_id",
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("treatment_count"),
            total("treatment_cost").alias("lifetime_cost"),
        )
    )
    totals = materialize(
        add_to_totals(tables.read(PATIENT_TOTALS), batch_totals, ["patient_id"])
    )
    candidate_bills = filter_to_key_range(
        tables.read(RUNNING_BILLS), totals, "patient_id"
    )
    original_bills = candidate_bills.withColumn("total_amount", F.col("entered_amount"))
    bills = overwrite_bills(original_bills, totals, how="inner")
    return Changes(
        updated={PATIENT_TOTALS: totals, RUNNING_BILLS: bills.drop("outcome")}
    )


BILL_TOTALS = StreamJob(
    schemas.TREATMENTS,
    _update_bill_totals,
    columns=("appointment_id", "treatment_cost"),
    opening=_initialize_billing,
)


def stream_bill_totals(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Update each patient's lifetime cost and bills as treatments arrive, and return the totals.

    Only existing bills are updated. A bill keeps its original amount if the total overflows.
    """
    totals = BILL_TOTALS.replay(spark, source, output, deliveries).read(PATIENT_TOTALS)
    return totals.withColumn("fits_bill", fits_decimal_type("lifetime_cost", MONEY))
