"""Test that chained jobs neither lose nor double-count data from earlier outputs."""

from decimal import Decimal

import pytest

from daybook.plans.clinic import billing, booking
from daybook.plans.clinic.reports import billing_per_patient
from daybook.plans.clinic.run import clinic_catch_up, clinic_resume, clinic_run
from daybook.plans.loading import loads, upkeep
from daybook.plans.marketplace import (
    audit,
    commissions,
    orders,
    payments,
    reviews,
    stock,
)
from daybook.plans.marketplace.listings import mean_ratings
from daybook.plans.marketplace.reports import top_customers
from daybook.plans.marketplace.run import marketplace_run
from daybook.schemas import DOMAIN_TABLES, OUTCOMES, TABLES
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Tables
from daybook.streaming.clinic import stream_slot_booking
from tests.support import NOON, to_multiset, make_shuffled_df, make_request, to_tuples
from tests.test_clinic import (
    TEN,
    make_bill_request,
    book,
    write_clinic_tables,
    treatment_request,
)
from tests.test_marketplace import order, write_shop_tables


@pytest.fixture
def chain(spark, tmp_path):
    """Provide a runner that feeds each job the source and prior outputs, and returns all paths."""

    def run_jobs(source, *jobs):
        paths = [source] if isinstance(source, str) else list(source)
        for job in jobs:
            output = str(tmp_path / f"step-{len(paths)}")
            job(spark, paths, output)
            paths.append(output)
        return paths

    return run_jobs


def add_bill_request(seq, patient_id, amount):
    return make_request(seq, "add_bill", patient_id=patient_id, amount=Decimal(amount))


def paid(seq, amount, **order_ref):
    return make_request(
        seq,
        "add_payment",
        amount=Decimal(amount),
        payment_status="Completed",
        **order_ref,
    )


@pytest.mark.parametrize(
    "job",
    [
        booking.book_appointments,
        booking.book_with_treatment,
        billing.generate_bills,
        billing.refresh_bills,
        orders.place_orders,
        orders.orders_with_restocks,
        payments.record_payments,
        payments.place_and_pay_orders,
        reviews.add_reviews,
        reviews.refresh_product_ratings,
        commissions.calculate_commissions,
        stock.apply_product_updates,
        audit.audit_product_updates,
        loads.load_patients,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, odd, chain, job):
    source, first_output, second_output = chain(odd, job, job)

    after_first = Tables(spark, source, first_output)
    after_second = Tables(spark, source, first_output, second_output)
    written_tables = [
        table
        for table in (*DOMAIN_TABLES, OUTCOMES)
        if table.name in Tables(spark, second_output)
    ]
    assert written_tables
    for table in written_tables:
        assert to_multiset(after_second.read(table)) == to_multiset(
            after_first.read(table)
        ), table.name
        assert set(after_second.in_full(table).columns) <= {*table.columns, "seq"}


def test_full_run_records_payment_without_duplicating_order(spark, tmp_path, chain):
    source = write_shop_tables(tmp_path, order(1, 2), paid(2, 9, order_seq=1))
    final_tables = Tables(spark, chain(source, orders.place_orders, marketplace_run))
    assert to_tuples(final_tables["shop_orders"], "order_id") == [(1,)]
    assert to_tuples(final_tables["payments"], "order_id") == [(1,)]
    assert (2, 3) in to_tuples(final_tables["products"], "product_id", "stock_qty")


def test_generating_bills_preserves_manually_added_bills(spark, tmp_path, chain):
    visit_tables = {
        "appointments": [(1, 1, 1, TEN)],
        "treatments": [(1, 1, 1, Decimal(500))],
    }
    source = write_clinic_tables(
        tmp_path,
        add_bill_request(1, 1, 70),
        add_bill_request(2, 2, 30),
        make_bill_request(3, 1),
        **visit_tables,
    )
    paths = chain(
        source, billing.generate_bills, booking.book_with_treatment, clinic_run
    )

    for num_paths in (2, 3, 4):
        billing_df = billing_per_patient(spark, paths[:num_paths])
        assert dict(to_tuples(billing_df, "patient_id", "total_billing")) == {
            1: 570,
            2: 30,
            3: 0,
        }
        assert (
            len(
                to_multiset(
                    billing.get_current_bills(Tables(spark, paths[:num_paths])),
                    "bill_id",
                )
            )
            == 3
        )


def test_checkout_preserves_earlier_payments(spark, tmp_path, chain):
    requests = paid(1, 100, order_id=7), order(2, 1), paid(3, 20, order_seq=2)
    source = write_shop_tables(tmp_path, *requests, shop_orders=[(7, 1)])
    paths = chain(source, payments.place_and_pay_orders, payments.record_payments)
    for num_paths in (2, 3):
        assert to_tuples(top_customers(spark, paths[:num_paths])) == [
            (1, "Buyer", 2, 120)
        ]


def test_reports_combine_stored_tables_with_new_requests(spark, tmp_path, chain):
    def make_requests(seq, rating):
        return [
            make_request(seq, "add_review", customer_id=1, product_id=1, rating=rating),
            make_request(
                seq + 1, "calculate_commission", vendor_id=1, sales_month="2025-09"
            ),
        ]

    order_tables = {
        "shop_orders": [(1, 1, NOON)],
        "order_items": [(1, 1, 1, 1, Decimal(50))],
    }
    jobs = reviews.add_reviews, commissions.calculate_commissions
    _, *outputs = chain(
        write_shop_tables(tmp_path, *make_requests(1, 5), **order_tables), *jobs
    )
    updated_source = [
        write_shop_tables(
            tmp_path,
            *make_requests(1, 5),
            *make_requests(3, 2),
            name="grown",
            **order_tables,
        ),
        *outputs,
    ]

    assert to_tuples(mean_ratings(spark, updated_source)) == [(1, 2, 3.5)]
    assert to_multiset(
        commissions.vendor_monthly_commissions(spark, updated_source), "total_sales"
    ) == {(50,): 2}


def test_incremental_bookings_refresh_existing_bills(spark, tmp_path, chain):
    source = write_clinic_tables(
        tmp_path, make_bill_request(1, 1), treatment_request(2, 1, TEN, 500)
    )
    final_tables = Tables(spark, chain(source, billing.generate_bills, clinic_resume))
    assert to_tuples(final_tables["billing"]) == [(1, 1, 500, "Pending")]


def test_full_run_does_not_rebook_streamed_requests(spark, tmp_path, chain):
    source = write_clinic_tables(
        tmp_path, book(1, 1), slots=[(1, 1, TEN, False), (2, 1, TEN, False)]
    )
    final_tables = Tables(spark, chain(source, stream_slot_booking, clinic_run))
    assert dict(to_tuples(final_tables["slots"], "slot_id", "is_booked")) == {
        1: True,
        2: False,
    }
    assert to_tuples(final_tables["appointments"], "appointment_id") == [(1,)]


def test_chained_add_column_jobs_preserve_both_columns(spark, tmp_path, chain):
    def add_room_column(session, source, output):
        upkeep.add_column(
            session, source, output, column="Room no", column_type="string"
        )

    paths = chain(
        write_clinic_tables(tmp_path, appointments=[(1, 1, 1, TEN)]),
        upkeep.add_column,
        add_room_column,
    )

    appointments_df = upkeep.read_table(spark, paths, "appointments")
    assert appointments_df.columns == [
        *TABLES["appointments"].columns,
        "bill_id",
        "Room no",
    ]
    assert to_tuples(appointments_df) == [(1, 1, 1, TEN, None, None, None, None)]


@pytest.mark.parametrize(
    "job", [booking.book_with_treatment, clinic_run, clinic_catch_up]
)
def test_row_updates_preserve_added_column_values(spark, tmp_path, chain, job):
    slots_df = make_shuffled_df(
        spark, [(1, 1, TEN, False, "B12")], f"{TABLES['slots'].schema}, room string"
    )
    rooms_path = publish(
        spark, str(tmp_path / "rooms"), Changes({"slots": slots_df})
    ).folder
    paths = chain(
        [write_clinic_tables(tmp_path, treatment_request(1, 1, TEN, 5)), rooms_path],
        job,
    )
    assert to_tuples(upkeep.read_table(spark, paths, "slots")) == [
        (1, 1, TEN, True, "B12")
    ]
