"""Test clinic job outputs against worked examples and the sequential reference model."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from daybook.plans.clinic import billing, booking, run
from daybook.plans.clinic.patients import duplicate_patient_groups
from daybook.plans.clinic.reports import billing_per_patient
from daybook.schemas import DOMAINS
from daybook.sources.tables import Tables
from tests.one_by_one import ClinicModel
from tests.support import to_multiset, make_request, to_tuples, write_tables

TEN, ELEVEN, TWELVE, TWO = (datetime(2025, 9, 6, hour) for hour in (10, 11, 12, 14))
BIRTH_DATE = date(1990, 1, 1)
# All patient and doctor records in these tests are synthetic.
CLINIC_TABLES = {
    "patients": [(n, f"Patient {n}", BIRTH_DATE) for n in (1, 2, 3)],
    "doctors": [(n, f"Doctor {n}", "General") for n in (1, 2, 3)],
    "treatment_types": [(1, "Scan", Decimal(500)), (2, "Biopsy", Decimal(1500))],
    "slots": [
        (1, 1, TEN, False),
        (2, 1, ELEVEN, False),
        (3, 2, TWELVE, False),
        (4, 3, TWO, False),
    ],
}


def book(seq, patient_id, slot_time=TEN, doctor_id=1):
    return make_request(
        seq, "book", patient_id=patient_id, doctor_id=doctor_id, slot_time=slot_time
    )


def treatment_request(seq, patient_id, slot_time, cost, doctor_id=1):
    treatment = {
        "kind": "book_treat",
        "treatment_type_id": 1,
        "treatment_cost": Decimal(cost),
    }
    return book(seq, patient_id, slot_time, doctor_id) | treatment


def make_bill_request(seq, patient_id):
    return make_request(seq, "make_bill", patient_id=patient_id)


def write_clinic_tables(tmp_path, *requests, **tables):
    return write_tables(
        tmp_path / "source", requests=requests, **CLINIC_TABLES | tables
    )


def test_clinic_run_end_to_end(spark, tmp_path, output):
    source = write_clinic_tables(
        tmp_path,
        treatment_request(1, 1, TEN, 500),
        make_bill_request(2, 1),
        book(3, 2, ELEVEN),
        make_bill_request(4, 2),
    )

    billing_df = run.clinic_run(spark, source, output)

    final_tables = Tables(spark, output)
    assert to_multiset(billing_df, "patient_id", "total_billing") == to_multiset(
        [(1, 500), (2, 0), (3, 0)]
    )
    assert sorted(to_tuples(final_tables["appointments"])) == [
        (1, 1, 1, TEN, "Scheduled", 1),
        (2, 2, 1, ELEVEN, "Scheduled", None),
    ]
    assert to_tuples(final_tables["treatments"]) == [(1, 1, 1, 500, None)]
    assert to_multiset(final_tables["billing"]) == to_multiset(
        [(1, 1, 500, "Pending"), (2, 2, 0, "Pending")]
    )
    assert to_multiset(
        booking.free_slots(final_tables["slots"]), "slot_id"
    ) == to_multiset([(3,), (4,)])
    assert sorted(to_tuples(final_tables["outcomes"], "seq", "message")) == [
        (1, "Appointment and treatment successfully booked."),
        (2, "Bill generated with total amount: ₹500.00"),
        (3, "Appointment successfully booked."),
        (4, "Bill generated with total amount: ₹0.00"),
    ]
    assert (
        spark.read.parquet(f"{output}/reports/appointment_details.parquet").count() == 2
    )
    assert to_tuples(
        spark.read.parquet(f"{output}/reports/treatments_by_doctor.parquet")
    ) == [("Doctor 1", "Patient 1", TEN, "Scan", 500, None)]


def test_clinic_run_matches_reference_model(scattered, odd, odd_rows, output):
    run.clinic_run(scattered, odd, output)

    final_tables = Tables(scattered, output)
    model = ClinicModel(odd_rows)
    assert dict(to_tuples(final_tables["outcomes"], "seq", "reason")) == model.reasons
    for table in DOMAINS["clinic"]:
        assert to_multiset(final_tables.read(table)) == to_multiset(
            model.rows(table.name)
        ), table.name


@pytest.mark.parametrize(
    "job, kind",
    [
        (booking.book_appointments, "book"),
        (booking.book_with_treatment, "book_treat"),
        (billing.generate_bills, "make_bill"),
    ],
)
def test_job_for_each_request_kind_matches_reference_model(
    spark, odd, odd_rows, output, job, kind
):
    job(spark, odd, output)

    final_tables = Tables(spark, odd, output)
    model = ClinicModel(odd_rows, [kind])
    changed_tables = (
        ["billing"] if kind == "make_bill" else ["slots", "appointments", "treatments"]
    )
    for name in changed_tables:
        assert to_multiset(final_tables[name]) == to_multiset(model.rows(name)), name


def test_request_for_unknown_patient_leaves_slot_free(spark, tmp_path):
    source = write_clinic_tables(tmp_path, book(1, 99), book(2, 1), book(3, 99))
    decisions_df = booking.book_appointments(spark, source)
    assert dict(to_tuples(decisions_df, "seq", "reason")) == {
        1: "bad_patient",
        2: None,
        3: "no_slot",
    }


def test_booking_requires_exact_time_and_explicitly_free_slot(spark, tmp_path):
    slots = [(1, 1, TEN, False), (2, 1, ELEVEN, None)]
    requests = (
        book(1, 1, TEN + timedelta(seconds=1)),
        book(2, 1, ELEVEN),
        book(3, 1, None),
    )
    decisions_df = booking.book_appointments(
        spark, write_clinic_tables(tmp_path, *requests, slots=slots)
    )
    assert to_multiset(decisions_df, "reason") == {("no_slot",): 3}


def test_treatment_updates_paid_bill_unless_total_overflows(spark, tmp_path, output):
    paid_bill_requests = [
        make_request(
            n, "add_bill", patient_id=n, amount=Decimal(500), payment_status="Paid"
        )
        for n in (1, 2, 3)
    ]
    source = write_clinic_tables(
        tmp_path,
        *paid_bill_requests,
        treatment_request(4, 1, TEN, 300),
        treatment_request(5, 2, ELEVEN, 60_000_000),
        treatment_request(6, 2, TWELVE, 60_000_000, doctor_id=2),
        appointments=[(1, 1, 1, TWO), (2, 3, 1, TWO)],
        treatments=[(1, 1, 1, Decimal(500)), (2, 2, 1, Decimal(7))],
    )

    booking.book_with_treatment(spark, source, output)

    expected = [(1, 1, 800, "Paid"), (2, 2, 500, "Paid"), (3, 3, 500, "Paid")]
    assert sorted(to_tuples(Tables(spark, output)["billing"])) == expected


def test_second_run_resumes_from_previous_output(spark, tmp_path, output):
    requests = [
        treatment_request(1, 1, TEN, 500),
        make_bill_request(2, 1),
        treatment_request(3, 1, ELEVEN, 300),
        make_bill_request(4, 1),
    ]
    run.clinic_run(spark, write_clinic_tables(tmp_path, *requests[:2]), output)
    next_source = write_tables(tmp_path / "next", requests=requests)

    run.clinic_run(spark, [next_source, output], f"{output}-2")

    bills_df = Tables(spark, f"{output}-2")["billing"]
    assert sorted(to_tuples(bills_df)) == [
        (1, 1, 800, "Pending"),
        (2, 1, 800, "Pending"),
    ]


def test_jobs_use_existing_billing_table(spark, tmp_path, output):
    source = write_clinic_tables(
        tmp_path,
        make_bill_request(1, 1),
        make_bill_request(2, 1),
        treatment_request(3, 1, TEN, 500),
    )
    billing.generate_bills(spark, source, output)
    booking.book_with_treatment(spark, [source, output], f"{output}-2")

    billing_df = billing_per_patient(spark, [source, output, f"{output}-2"])

    assert dict(to_tuples(billing_df, "patient_id", "total_billing")) == {
        1: 1000,
        2: 0,
        3: 0,
    }


def test_mark_slots_booked_is_idempotent(spark, odd, output):
    assert booking.mark_slots_booked(spark, odd, output).where("changed").count() > 0
    assert booking.mark_slots_booked(spark, [odd, output]).where("changed").count() == 0


def test_backfill_slot_ids_is_idempotent(spark, odd, output):
    assert ("filled",) in to_multiset(
        booking.backfill_slot_ids(spark, odd, output), "outcome"
    )
    assert ("filled",) not in to_multiset(
        booking.backfill_slot_ids(spark, [odd, output]), "outcome"
    )


def test_earlier_request_takes_priority_over_exact_time_match(spark, tmp_path):
    source = write_clinic_tables(
        tmp_path, book(1, 1, TEN.replace(hour=9)), book(2, 2), book(3, 3, ELEVEN)
    )
    assert sorted(to_tuples(booking.book_next_free_slot(spark, source))) == [
        (1, None, 1, TEN),
        (2, None, 2, ELEVEN),
        (3, "no_slot", None, None),
    ]


def test_duplicate_patients_are_grouped_transitively_by_name_and_email(spark, tmp_path):
    linked_patients = [
        (n, f"Name {n // 2}", BIRTH_DATE, None, f"{(n + 1) // 2}@example.test")
        for n in range(60)
    ]
    unmatched_patients = [
        (100, " ", BIRTH_DATE, None, "n/a"),
        (101, "", BIRTH_DATE, None, "n/a"),
    ]
    groups_df = duplicate_patient_groups(
        spark, write_tables(tmp_path, patients=linked_patients + unmatched_patients)
    )
    assert to_multiset(groups_df, "group_id", "group_size") == {
        (0, 60): 60,
        (100, 1): 1,
        (101, 1): 1,
    }
