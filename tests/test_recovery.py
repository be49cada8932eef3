"""Test that incremental and streaming jobs match a clean run after failures, late data or duplicates."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybook.plans.clinic.run import (
    booking_increments,
    clinic_catch_up,
    clinic_increments,
)
from daybook.plans.marketplace.run import (
    marketplace_catch_up,
    marketplace_increments,
    order_increments,
)
from daybook.schemas import REQUESTS
from daybook.sources import output as writing
from daybook.sources.feeds import Feed
from daybook.sources.folders import FINISHED
from daybook.sources.ledger import CommitLog
from daybook.sources.tables import Tables
from daybook.streaming import clinic, intake, marketplace, sql
from tests.one_by_one import MAX_BILL_AMOUNT, ClinicModel, MarketplaceModel
from tests.support import (
    NOON,
    assert_tables_equal,
    to_multiset,
    make_shuffled_df,
    make_request,
    run_sql,
    to_tuples,
    write_tables,
)
from tests.test_marketplace import order, write_shop_tables


def inject_failure_once(monkeypatch, at_step, after_finishing):
    """Raise an error once, just before or after the given step's completion marker is written."""
    original_touch = writing.touch
    step_counter = iter(range(1000))

    def failing_touch(spark, path):
        should_fail = path.endswith(FINISHED) and next(step_counter) == at_step
        if after_finishing or not should_fail:
            original_touch(spark, path)
        if should_fail:
            raise OSError("stopped by the test")

    monkeypatch.setattr(writing, "touch", failing_touch)


@pytest.mark.parametrize(
    "increments, books, changed",
    [
        (booking_increments, ClinicModel, "slots appointments treatments"),
        (
            order_increments,
            MarketplaceModel,
            "products shop_orders order_items audit_log",
        ),
        (clinic_increments, ClinicModel, "slots appointments treatments billing"),
        (
            marketplace_increments,
            MarketplaceModel,
            "products shop_orders order_items payments reviews commissions audit_log",
        ),
    ],
)
def test_incremental_job_recovers_from_failure(
    spark, odd, odd_rows, output, monkeypatch, increments, books, changed
):
    inject_failure_once(monkeypatch, at_step=2, after_finishing=False)
    with pytest.raises(OSError):
        increments(spark, odd, output).run(4)

    job = increments(spark, odd, output)
    job.run(2)

    model = books(odd_rows, job.kinds)
    assert to_multiset(job.tables()["outcomes"], "seq", "reason") == to_multiset(
        list(model.reasons.items())
    )
    for name in changed.split():
        assert to_multiset(Tables(spark, [odd, output])[name]) == to_multiset(
            model.rows(name)
        ), name


def test_rerun_without_new_requests_writes_nothing(spark, odd, output):
    initial_outcomes = to_multiset(clinic_catch_up(spark, odd, output))
    files = sorted(Path(output).rglob("*"))
    assert to_multiset(clinic_catch_up(spark, odd, output)) == initial_outcomes
    assert sorted(Path(output).rglob("*")) == files


def test_late_arriving_request_is_applied_on_next_run(spark, tmp_path, output):
    products = [{"product_id": 1, "stock_qty": 5}]
    late, on_time = (
        make_request(seq, "place_order", product_id=1, quantity=2) for seq in (1, 2)
    )
    for name, requests in [("before", [on_time]), ("after", [on_time, late, on_time])]:
        source = write_tables(tmp_path / name, products=products, requests=requests)
        outcomes_df = marketplace_catch_up(spark, source, output)
    assert sorted(to_tuples(outcomes_df, "seq", "new_id")) == [(1, 2), (2, 1)]
    assert to_tuples(Tables(spark, source, output)["products"], "stock_qty") == [(1,)]


def test_incremental_run_matches_separate_runs_on_dirty_order_items(
    spark, tmp_path, output
):
    def make_review_and_commission_requests(seq):
        return [
            make_request(seq, "add_review", customer_id=1, product_id=1, rating=4),
            make_request(
                seq + 1, "calculate_commission", vendor_id=1, sales_month="2025-09"
            ),
        ]

    # Synthetic data: a duplicate order, items with null keys, and an item whose order is placed later.
    existing_orders = [(-1, None, NOON), (-1, None, NOON), (None, 1, NOON)]
    order_items = [
        (None, -1, 1, 1, 1),
        (2, None, 1, 1, 10),
        (2, -1, None, 1, 20),
        (3, 0, 1, 1, 50),
    ]
    requests = [
        *make_review_and_commission_requests(1),
        order(3, 1),
        order(3, 1),
        *make_review_and_commission_requests(4),
        order(6, 1),
    ]
    source = write_shop_tables(
        tmp_path, *requests, shop_orders=existing_orders, order_items=order_items
    )

    outcomes_df = marketplace_catch_up(spark, source, output, increments=2)

    assert sorted(to_tuples(outcomes_df, "seq", "new_id", "total_sales")) == [
        (1, None, None),
        (2, 1, 2),
        (3, 0, None),
        (4, 1, None),
        (5, 2, 852),
        (6, 1, None),
    ]
    new_items_df = Tables(spark, source, output)["order_items"].where("product_id = 2")
    assert sorted(to_tuples(new_items_df, "order_item_id", "order_id")) == [
        (4, 0),
        (5, 1),
    ]


def test_stream_ingests_new_rows_with_same_timestamp_or_lower_id(
    spark, tmp_path, output
):
    requests = [make_request(seq, "book", received_at=NOON) for seq in (2, 3, 1)]
    order_items = [(key, 1, 1, 1, Decimal(10)) for key in (4, 5, 3)]
    static_tables = {
        "sellers": [(1,)],
        "products": [(1, 1)],
        "shop_orders": [(1, 1, NOON)],
    }
    for row_count in (2, 3):
        streamed_tables = {
            "requests": requests[:row_count],
            "order_items": order_items[:row_count],
        }
        source = write_tables(
            tmp_path / str(row_count), **streamed_tables, **static_tables
        )
        intake_df = intake.stream_request_intake(spark, source, f"{output}/landed")
        commissions_df = marketplace.stream_vendor_commissions(
            spark, source, f"{output}/settled"
        )
        assert to_tuples(intake_df, "request_count") == [(row_count,)]
        assert to_tuples(commissions_df, "total_sales") == [(10 * row_count,)]


def test_running_stream_compacts_commits_without_data_loss(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("daybook.sources.ledger.REWRITE_EVERY", 2)
    source = write_tables(
        tmp_path / "source", products=[{"product_id": 1, "stock_qty": 4}]
    )
    job = marketplace.STOCK_ADMISSION
    feed = Feed(spark, str(tmp_path / "feed"), job.table)
    Path(feed.folder).mkdir()

    query = job.start(spark, source, feed.folder, output, processingTime="0 seconds")
    for key in range(5):
        feed.deliver(make_shuffled_df(spark, [(key, 1, 1, 1, None)], job.table.schema))
        query.processAllAvailable()
    query.stop()

    decisions_df = job.tables(spark, source, output).read(marketplace.LINE_DECISIONS)
    assert sorted(to_tuples(decisions_df)) == [
        (n, 1, n < 4, max(3 - n, 0)) for n in range(5)
    ]
    assert list(CommitLog(spark, output).finished()) == [0, 4, 5]


@pytest.mark.parametrize("after_finishing", [False, True])
@pytest.mark.parametrize(
    "stream, statement",
    [
        (marketplace.stream_stock_admission, sql.LINE_DECISIONS),
        (clinic.stream_slot_booking, sql.BOOKING_DECISIONS),
        (clinic.stream_bill_totals, sql.PATIENT_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_after_mid_batch_failure(
    spark, odd, output, monkeypatch, stream, statement, after_finishing
):
    inject_failure_once(monkeypatch, at_step=1, after_finishing=after_finishing)
    with pytest.raises(StreamingQueryException):
        stream(spark, odd, output)
    assert_tables_equal(
        stream(spark, odd, output, deliveries=1).toArrow(), run_sql(odd, statement)
    )


def feed_out_of_order(spark, job, source, tmp_path):
    """Stream the table in three out-of-order batches. Requests are redelivered in the next batch."""
    feed = Feed(spark, str(tmp_path / "feed"), job.table)
    output = str(tmp_path / "output")
    bucket = F.pmod(F.hash(job.table.key), F.lit(3))
    for batch_index in range(3):
        first_bucket = batch_index - 1 if job.table is REQUESTS else batch_index
        feed.deliver(
            Tables(spark, source)
            .read(job.table)
            .where(bucket.between(first_bucket, batch_index))
        )
        job.start(spark, source, feed.folder, output).awaitTermination()
    return Tables(spark, [source, output])


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (
            intake.REQUEST_INTAKE,
            intake.LANDED_REQUESTS,
            "SELECT DISTINCT * FROM requests",
        ),
        (marketplace.PRODUCT_AUDIT, marketplace.UPDATE_LOG, sql.PRODUCT_UPDATE_LOG),
        (
            marketplace.PAYMENT_MATCHING,
            marketplace.ORDER_PAYMENTS,
            sql.ORDER_PAYMENT_PAIRS,
        ),
        (
            marketplace.VENDOR_COMMISSIONS,
            marketplace.SETTLEMENTS,
            sql.VENDOR_MONTH_TOTALS,
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_out_of_order_and_duplicate_deliveries_do_not_change_results(
    spark, odd, tmp_path, job, table, statement
):
    output_tables = feed_out_of_order(spark, job, odd, tmp_path)
    expected = run_sql(odd, statement)
    assert len(expected) > 0
    assert_tables_equal(output_tables.read(table).toArrow(), expected)


def test_streaming_product_ratings_match_batch_results(spark, odd, odd_rows, tmp_path):
    output_tables = feed_out_of_order(spark, marketplace.PRODUCT_RATINGS, odd, tmp_path)
    assert to_multiset(output_tables["products"]) == to_multiset(
        MarketplaceModel(odd_rows, ["add_review"]).rows("products")
    )


def test_streamed_bills_use_in_range_patient_total_or_original_amount(
    spark, odd, odd_rows, tmp_path
):
    output_tables = feed_out_of_order(spark, clinic.BILL_TOTALS, odd, tmp_path)

    costs = to_tuples(run_sql(odd, sql.PATIENT_TOTALS), "patient_id", "lifetime_cost")
    in_range_costs = {
        patient_id: cost for patient_id, cost in costs if abs(cost) <= MAX_BILL_AMOUNT
    }
    expected = {
        (bill["seq"], in_range_costs.get(bill["patient_id"], bill["amount"]))
        for bill in odd_rows["requests"]
        if bill["kind"] == "add_bill"
        and None not in (bill["patient_id"], bill["amount"])
    }
    assert to_multiset(
        output_tables["billing"], "bill_id", "total_amount"
    ) == to_multiset(list(expected))
