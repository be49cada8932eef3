"""Reports on appointments, treatments and bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import fits_decimal_type, coalesce_to_zero, total
from daybook.functions.times import month_of
from daybook.functions.text import is_one_of
from daybook.operators.joins import flag_key_exists, force_reshuffle
from daybook.operators.matching import match_in_order
from daybook.operators.timeline import Timeline
from daybook.plans.clinic.billing import (
    get_treatment_charges,
    get_current_bills,
    compute_lifetime_costs,
)
from daybook.plans.clinic.booking import (
    SLOT_JOIN_KEYS,
    decide_bookings,
    free_slots,
    get_requested_free_slots,
)
from daybook.schemas import MONEY, TOTAL
from daybook.sources.tables import Backlog, Source, Tables


def appointment_details(spark: SparkSession, source: Source) -> DataFrame:
    """List every appointment with its patient and doctor, where both are registered."""
    tables = Tables(spark, source)
    return (
        tables["appointments"]
        .join(tables["doctors"], "doctor_id")
        .join(tables["patients"], "patient_id")
        .select(
            "appointment_id",
            "patient_name",
            "doctor_name",
            "specialty",
            "appointment_date",
            "appointment_status",
        )
    )


def compute_bill_totals(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute ``bill_count`` and ``total_billing`` per patient; both are zero if never billed."""
    bill_totals = bills.groupBy("patient_id").agg(
        F.count("*").alias("bill_count"), total("total_amount").alias("total_billing")
    )
    return patients.join(bill_totals, "patient_id", "left").select(
        "patient_id",
        "patient_name",
        F.zeroifnull("bill_count").alias("bill_count"),
        coalesce_to_zero("total_billing").alias("total_billing"),
    )


def billing_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each patient's bills regardless of status, returning 0.00 for patients with none."""
    tables = Tables(spark, source)
    return compute_bill_totals(tables["patients"], get_current_bills(tables)).drop(
        "bill_count"
    )


def treatments_by_doctor(
    spark: SparkSession, source: Source, doctor_id: int = 1
) -> DataFrame:
    """List a doctor's treatments with patient, date, charged cost and notes."""
    tables = Tables(spark, source)
    return (
        tables["appointments"]
        .where(F.col("doctor_id") == doctor_id)
        .join(tables["doctors"], "doctor_id")
        .join(tables["patients"], "patient_id")
        .join(tables["treatments"], "appointment_id")
        .join(tables["treatment_types"], "treatment_type_id")
        .select(
            "doctor_name",
            "patient_name",
            "appointment_date",
            "treatment_name",
            "treatment_cost",
            "notes",
        )
    )


def slot_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find slots that are double-booked, used but not marked booked, or mismatch on doctor or time.

    Cancelled appointments are included, since cancelling never frees a slot.
    """
    tables = Tables(spark, source)
    slots = tables["slots"].withColumnRenamed("doctor_id", "slot_doctor_id")
    is_mismatch = (F.col("doctor_id") != F.col("slot_doctor_id")) | (
        F.col("appointment_date") != F.col("slot_time")
    )
    candidate_conflicts = F.array(
        F.lit("double_booked"),
        F.when(~F.coalesce("is_booked", F.lit(False)), "not_marked"),
        F.when(is_mismatch, "mismatch"),
    )
    return (
        tables["appointments"]
        .join(slots, "slot_id")
        .select(
            "slot_id", "appointment_id", F.explode(candidate_conflicts).alias("problem")
        )
        .dropna()
        .groupBy(force_reshuffle("slot_id"), "problem")
        .agg(
            F.count("*").alias("appointment_count"),
            F.min("appointment_id").alias("first_appointment_id"),
        )
        .where((F.col("problem") != "double_booked") | (F.col("appointment_count") > 1))
    )


def doctor_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Report each doctor's slots, bookings, cancellations and treatment revenue by month."""
    tables = Tables(spark, source)
    slot_stats = (
        tables["slots"]
        .groupBy("doctor_id", month_of("slot_time").alias("work_month"))
        .agg(
            F.count("*").alias("slot_count"),
            F.count_if("is_booked").alias("booked_slots"),
        )
    )
    costs = (
        tables["treatments"]
        .groupBy("appointment_id")
        .agg(F.sum("treatment_cost").alias("due"))
    )
    appointment_stats = (
        tables["appointments"]
        .join(costs, "appointment_id", "left")
        .groupBy("doctor_id", month_of("appointment_date").alias("work_month"))
        .agg(
            F.count("*").alias("appointment_count"),
            F.count_if(is_one_of(F.col("appointment_status"), "Cancelled")).alias(
                "cancelled"
            ),
            total("due").alias("revenue"),
        )
    )
    return (
        slot_stats.join(appointment_stats, ["doctor_id", "work_month"], "full")
        .join(tables["doctors"], "doctor_id", "left_semi")
        .select(
            "doctor_id",
            "work_month",
            F.zeroifnull("slot_count").alias("slot_count"),
            F.zeroifnull("booked_slots").alias("booked_slots"),
            (F.col("booked_slots") / F.col("slot_count")).alias("utilisation"),
            F.zeroifnull("appointment_count").alias("appointment_count"),
            F.zeroifnull("cancelled").alias("cancelled_count"),
            coalesce_to_zero("revenue").alias("revenue"),
        )
    )


def billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each patient's billed and outstanding totals against their treatment costs.

    Every bill is a lifetime total, so repeated bills show as ``overbilled``. ``is_stale`` is true
    when the latest bill differs from the current lifetime cost.
    """
    tables = Tables(spark, source)
    is_open = is_one_of(F.col("payment_status"), "Unpaid", "Pending")
    bill_totals = (
        get_current_bills(tables)
        .groupBy("patient_id")
        .agg(
            total("total_amount").alias("billed"),
            total(F.when(is_open, F.col("total_amount"))).alias("open"),
            F.max_by("total_amount", "bill_id").alias("latest_amount"),
        )
    )
    cost = coalesce_to_zero("lifetime_cost")
    return (
        tables["patients"]
        .join(compute_lifetime_costs(tables), "patient_id", "left")
        .join(bill_totals, "patient_id", "left")
        .select(
            "patient_id",
            cost.alias("lifetime_cost"),
            coalesce_to_zero("billed").alias("billed_total"),
            coalesce_to_zero("open").alias("open_total"),
            (coalesce_to_zero("billed") - cost).alias("overbilled"),
            "latest_amount",
            F.coalesce(F.col("latest_amount") != cost, F.lit(False)).alias("is_stale"),
        )
    )


def patient_cost_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each patient's running treatment total, which is lost when bills are overwritten."""
    tables = Tables(spark, source)
    costs = get_treatment_charges(tables["treatments"], tables).select(
        "treatment_id", "patient_id", "treatment_cost"
    )
    return (
        Timeline.of(costs, ["patient_id"], ["treatment_id"])
        .running_sums(running_total=F.col("treatment_cost").cast(TOTAL))
        .withColumn("fits_bill", fits_decimal_type("running_total", MONEY))
        .drop("treatment_cost")
    )


def treatment_cost_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each doctor's charges per treatment type with the catalogue's standard cost."""
    tables = Tables(spark, source)
    charged_total = total("treatment_cost")
    standard_total = total("standard_cost")
    return (
        get_treatment_charges(tables["treatments"], tables)
        .join(tables["treatment_types"], "treatment_type_id")
        .groupBy("doctor_id", force_reshuffle("treatment_type_id"))
        .agg(
            F.count("*").alias("treatment_count"),
            charged_total.alias("charged_total"),
            standard_total.alias("standard_total"),
            (charged_total - standard_total).alias("difference"),
            F.count_if(F.col("treatment_cost") > F.col("standard_cost")).alias(
                "above_standard"
            ),
        )
    )


def unmet_booking_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Report each doctor's days with ``no_slot`` rejections and the remaining free slot count.

    Remaining free slots indicate a scheduling mismatch; none indicates insufficient capacity.
    """
    tables = Backlog(spark, source)
    request_cols = [
        "patient_id",
        *SLOT_JOIN_KEYS,
        "treatment_type_id",
        "treatment_cost",
    ]
    group_keys = ["doctor_id", F.col("slot_time").cast("date").alias("work_date")]
    demand = (
        decide_bookings(
            tables.requests("book", "book_treat", columns=request_cols), tables
        )
        .where(F.col("slot_time").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.count_if("accepted").alias("booked"),
            F.count_if(F.col("reason") == "no_slot").alias("turned_away"),
        )
        .where(F.col("turned_away") > 0)
    )
    free_slot_counts = free_slots(tables["slots"]).groupBy(*group_keys).count()
    remaining_slots = (F.zeroifnull("count") - F.col("booked")).alias("still_free")
    return (
        demand.join(free_slot_counts, ["doctor_id", "work_date"], "left")
        .join(tables["doctors"], "doctor_id", "left_semi")
        .select(*demand.columns, remaining_slots)
    )


def leaked_slots(spark: SparkSession, source: Source) -> DataFrame:
    """List slots that ``book`` requests would leak if reserved before validating the patient.

    A non-transactional booking system leaves these marked as booked with no appointment.
    They can be released when migrating from such a system.
    """
    tables = Backlog(spark, source)
    requests = tables.requests("book")
    match_results = match_in_order(
        claims=flag_key_exists(requests, "patient_id", tables["patients"], "known"),
        offers=get_requested_free_slots(requests, tables),
        keys=SLOT_JOIN_KEYS,
        order=["seq"],
        offer_id="slot_id",
    )
    orphaned_slots = match_results.where(F.col("available") & ~F.col("known"))
    return orphaned_slots.select("slot_id", *SLOT_JOIN_KEYS, "seq", "patient_id")


def repeated_treatments(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate treatments with different IDs and compute the resulting overcharge."""
    treatments = Tables(spark, source)["treatments"]
    duplicate_count = F.count("*") - 1
    return (
        treatments.groupBy(
            "appointment_id", "treatment_type_id", "treatment_cost", "notes"
        )
        .agg(
            F.min("treatment_id").alias("treatment_id"),
            duplicate_count.alias("repeats"),
        )
        .where(F.col("repeats") > 0)
        .withColumn(
            "overcharged", (F.col("repeats") * F.col("treatment_cost")).cast(TOTAL)
        )
        .select("treatment_id", "appointment_id", "repeats", "overcharged")
    )
