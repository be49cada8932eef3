"""Booking jobs that allocate doctors' slots and create appointments and treatments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import seconds_between
from daybook.operators.joins import flag_key_exists, look_up, update_rows
from daybook.operators.matching import match_in_order
from daybook.operators.next_free import match_next_free
from daybook.operators.rows import conform_to_table, validate_requests, to_outcome_rows
from daybook.operators.timeline import assign_ids
from daybook.plans.clinic import billing
from daybook.schemas import APPOINTMENTS, SLOTS, TREATMENTS
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

# Response messages for booking requests.
BOOKED_MESSAGE = "Appointment successfully booked."
NO_SLOT_MESSAGE = "No available slot for the doctor at the specified time."
BOOKED_WITH_TREATMENT_MESSAGE = "Appointment and treatment successfully booked."
ROLLED_BACK_MESSAGE = "Transaction failed. Changes have been rolled back."

SLOT_JOIN_KEYS = ("doctor_id", "slot_time")


def free_slots(slots: DataFrame) -> DataFrame:
    """Return bookable slots. Slots with a null ``is_booked`` are excluded."""
    return slots.where(~F.col("is_booked"))


def get_requested_free_slots(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return free slots that match the doctor and time of at least one request."""
    requested_keys = requests.select(*SLOT_JOIN_KEYS).distinct()
    return look_up(
        free_slots(tables["slots"]), requested_keys, *SLOT_JOIN_KEYS, how="left_semi"
    )


def decide_bookings(
    requests: DataFrame, tables: Tables, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add ``accepted``, ``reason``, ``message`` and the assigned ``slot_id`` to booking requests.

    Requests for the same doctor and time are assigned free slots in ``order``, lowest slot ID
    first. A rejected request does not consume a slot.
    """
    flagged_requests = flag_key_exists(
        requests, "patient_id", tables["patients"], "known_patient"
    )
    is_invalid_treatment = F.lit(False)
    if "treatment_type_id" in requests.columns:
        flagged_requests = flag_key_exists(
            flagged_requests,
            "treatment_type_id",
            tables["treatment_types"],
            "known_type",
        )
        is_invalid_treatment = is_treatment_requested() & (
            ~F.col("known_type") | F.isnull("treatment_cost")
        )
    match_results = match_in_order(
        claims=flagged_requests,
        offers=get_requested_free_slots(requests, tables),
        keys=SLOT_JOIN_KEYS,
        order=order,
        offer_id="slot_id",
        eligible=F.col("known_patient") & ~is_invalid_treatment,
    )
    validated_requests = validate_requests(
        match_results,
        no_slot=~F.col("available"),
        bad_patient=~F.col("known_patient"),
        bad_treatment=is_invalid_treatment,
    )
    message = (
        F.when(
            is_treatment_requested() & F.col("accepted"), BOOKED_WITH_TREATMENT_MESSAGE
        )
        .when(is_treatment_requested(), ROLLED_BACK_MESSAGE)
        .when(F.col("accepted"), BOOKED_MESSAGE)
        .when(F.col("reason") == "no_slot", NO_SLOT_MESSAGE)
    )
    return validated_requests.select(
        *requests.columns, "slot_id", "accepted", "reason", message.alias("message")
    )


def is_treatment_requested() -> Column:
    """Return a predicate for booking requests that include a treatment."""
    return F.col("kind") == "book_treat"


def assign_appointment_ids(
    bookings: DataFrame, tables: Tables, **extra_last_ids: int
) -> DataFrame:
    """Assign a sequential ``appointment_id``, and any extra IDs, to each accepted booking."""
    last_id = tables.last_id("appointments")
    return assign_ids(
        bookings, ["seq"], F.col("accepted"), appointment_id=last_id, **extra_last_ids
    )


def new_appointments(bookings: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a Scheduled appointment for each accepted booking.

    ``slot_id`` is set only for bookings that include a treatment.
    """
    appointments = bookings.where("accepted").withColumns(
        {
            "appointment_date": F.col("slot_time"),
            "appointment_status": F.lit("Scheduled"),
            "slot_id": F.when(is_treatment_requested(), F.col("slot_id")),
        }
    )
    return conform_to_table(APPOINTMENTS, appointments, *extra_cols)


def build_new_treatments(bookings: DataFrame, tables: Tables) -> DataFrame:
    """Build a treatment with a sequential ID for each accepted booking that requested one."""
    treatment_bookings = bookings.where(F.col("accepted") & is_treatment_requested())
    treatments = treatment_bookings.select(
        "seq", "appointment_id", "treatment_type_id", "treatment_cost"
    )
    treatments_with_ids = assign_ids(
        treatments, ["seq"], treatment_id=tables.last_id("treatments")
    )
    return conform_to_table(
        TREATMENTS, tables.with_long_text(treatments_with_ids, "book_treat")
    )


def book_slots(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return all slots, setting ``is_booked`` on those referenced by ``bookings``."""
    booked_slot_ids = bookings.select("slot_id").dropna().distinct()
    return update_rows(
        slots, booked_slot_ids.withColumn("is_booked", F.lit(True)), "slot_id"
    )


def get_newly_booked_slots(bookings: DataFrame) -> DataFrame:
    """Return the slot rows updated by accepted bookings."""
    return conform_to_table(
        SLOTS, bookings.where("accepted").withColumn("is_booked", F.lit(True))
    )


def book_appointments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign each ``book`` request a free slot for its doctor and time, or a rejection reason.

    Writes the slots, the new appointments and each request's decision. Returns the decisions.
    """
    tables = Backlog(spark, source)
    bookings = assign_appointment_ids(
        decide_bookings(tables.requests("book"), tables), tables
    )
    decisions = bookings.withColumnRenamed("slot_id", "taken_slot_id").select(
        "seq", "accepted", "reason", "message", "taken_slot_id", "appointment_id"
    )
    changes = Changes(
        whole={
            "decisions": decisions,
            "slots": book_slots(tables.in_full(SLOTS), bookings),
        },
        added={
            "appointments": new_appointments(bookings),
            "outcomes": to_outcome_rows(bookings, "appointment_id"),
        },
    )
    return publish(spark, output, changes)["decisions"]


def book_with_treatment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Atomically book a slot, an appointment and a treatment for each request.

    Writes the slots, new appointments and treatments, bills and decisions. Bills of treated
    patients are updated to their new lifetime cost. Returns the decisions.
    """
    tables = Backlog(spark, source)
    bookings = assign_appointment_ids(
        decide_bookings(tables.requests("book_treat"), tables),
        tables,
        treatment_id=tables.last_id("treatments"),
    )
    accepted_bookings = bookings.where("accepted")
    patient_ids = accepted_bookings.select("patient_id").distinct()
    costs = billing.compute_lifetime_costs(tables, accepted_bookings).join(
        patient_ids, "patient_id", "left_semi"
    )
    bills = billing.overwrite_bills(billing.get_current_bills(tables), costs)
    outcomes = to_outcome_rows(bookings, "appointment_id").union(
        billing.get_manual_bill_outcomes(tables)
    )
    changes = Changes(
        whole={
            "decisions": bookings.select(
                "seq",
                "accepted",
                "reason",
                "message",
                "slot_id",
                "appointment_id",
                "treatment_id",
            ),
            "slots": book_slots(tables.in_full(SLOTS), accepted_bookings),
            "billing": bills.drop("outcome"),
        },
        added={
            "appointments": new_appointments(bookings),
            "treatments": conform_to_table(
                TREATMENTS, tables.with_long_text(accepted_bookings, "book_treat")
            ),
            "outcomes": outcomes,
        },
    )
    return publish(spark, output, changes)["decisions"]


def mark_slots_booked(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Mark every slot referenced by an appointment as booked, regardless of appointment status.

    Writes the slots and returns them with a ``changed`` flag that is true for newly marked slots.
    """
    tables = Tables(spark, source)
    is_booked = F.coalesce("is_booked", F.lit(False))
    original_slots = tables.in_full(SLOTS).withColumn("_was_booked", is_booked)
    slots = materialize(book_slots(original_slots, tables["appointments"]))
    publish(spark, output, Changes(whole={"slots": slots.drop("_was_booked")}))
    return slots.select(
        *SLOTS.columns, (is_booked & ~F.col("_was_booked")).alias("changed")
    )


def backfill_slot_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill ``slot_id`` for appointments where it is null.

    Matches them by doctor and time, lowest IDs first, to booked slots that no appointment
    references. Writes the appointments and returns each one's ``slot_id`` and ``outcome``.
    """
    tables = Tables(spark, source)
    stored_appointments = tables.in_full(APPOINTMENTS)
    appointments_with_slot = stored_appointments.where(F.col("slot_id").isNotNull())
    match_results = match_in_order(
        claims=stored_appointments.where(F.col("slot_id").isNull()).drop("slot_id"),
        offers=tables["slots"]
        .where("is_booked")
        .join(
            appointments_with_slot.select("slot_id").distinct(), "slot_id", "left_anti"
        )
        .withColumnRenamed("slot_time", "appointment_date"),
        keys=["doctor_id", "appointment_date"],
        order=["appointment_id"],
        offer_id="slot_id",
    )
    outcome = F.when(F.col("available"), "filled").otherwise("unmatched")
    backfill_results = match_results.withColumn("outcome", outcome).drop("available")
    appointments = appointments_with_slot.withColumn(
        "outcome", F.lit("kept")
    ).unionByName(materialize(backfill_results))
    publish(
        spark, output, Changes(whole={"appointments": appointments.drop("outcome")})
    )
    return appointments.select("appointment_id", "slot_id", "outcome")


def book_next_free_slot(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each ``book`` request its doctor's earliest free slot at or after the requested time.

    Only slots on the same day are considered. An earlier request has priority even over a later
    one for that exact time, which then falls back to the next free slot.
    """
    tables = Backlog(spark, source)
    slot_date = F.col("slot_time").cast("date")
    micros_since_midnight = (
        seconds_between(slot_date, F.col("slot_time")) * 10**6
    ).cast("bigint")
    time_cols = {"day": F.unix_date(slot_date), "time": micros_since_midnight}
    requests = flag_key_exists(
        tables.requests("book"), "patient_id", tables["patients"], "eligible"
    )
    match_results = match_next_free(
        claims=requests.withColumns(time_cols),
        offers=free_slots(tables["slots"]).drop("is_booked").withColumns(time_cols),
        keys=["doctor_id", "day"],
        order="seq",
        offer_id="slot_id",
    )
    validated_requests = validate_requests(
        match_results, no_slot=~F.col("available"), bad_patient=~F.col("eligible")
    )
    return validated_requests.select(
        "seq", "reason", "slot_id", F.col("slot_time").alias("booked_time")
    )
