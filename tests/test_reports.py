"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import datetime, timedelta
from decimal import Decimal

from daybook.plans.clinic import billing
from daybook.plans.clinic import reports as clinic
from daybook.plans.marketplace import listings
from daybook.plans.marketplace.baskets import products_bought_together
from daybook.plans.marketplace.commissions import commission_reconciliation
from daybook.plans.marketplace.reports import stock_cover
from daybook.plans.marketplace.versions import product_change_log
from daybook.sources.tables import Tables
from tests.support import NOON, to_multiset, make_request, to_tuples, write_tables
from tests.test_clinic import ELEVEN, TEN, book, write_clinic_tables
from tests.test_marketplace import write_shop_tables

MAY = datetime(2025, 5, 31, 23, 59, 59)
JUNE = datetime(2025, 6, 1)


def test_only_bills_of_recently_treated_patients_are_refreshed(spark, tmp_path):
    large_cost = Decimal(60_000_000)
    source = write_clinic_tables(
        tmp_path,
        *[
            make_request(n, "add_bill", patient_id=n, amount=Decimal(7))
            for n in (1, 2, 3)
        ],
        make_request(4, "add_bill", patient_id=1),
        appointments=[(1, 1, 1, MAY), (2, 1, 1, JUNE), (3, 2, 1, MAY), (4, 3, 1, JUNE)],
        treatments=[(n, n, 1, Decimal(n)) for n in (1, 2, 3)]
        + [(4, 4, 1, large_cost), (5, 4, 1, large_cost)],
    )
    assert sorted(to_tuples(billing.refresh_bills(spark, source))) == [
        (1, 1, 3, None, "refreshed"),
        (2, 2, 7, None, "untouched"),
        (3, 3, 7, None, "overflow"),
    ]


def test_unmet_demand_and_leaked_slots(spark, tmp_path):
    source = write_clinic_tables(
        tmp_path, book(1, 1), book(2, 2), book(3, 3), book(4, 99, ELEVEN)
    )
    assert to_tuples(clinic.unmet_booking_demand(spark, source)) == [
        (1, TEN.date(), 1, 2, 1)
    ]
    assert to_tuples(clinic.leaked_slots(spark, source)) == [(2, 1, ELEVEN, 4, 99)]


def test_repeated_treatments(spark, tmp_path):
    treatments = [(n, 1, 1, Decimal(40), None) for n in (5, 6, 7)] + [
        (8, 1, 1, Decimal(40), "again")
    ]
    duplicates_df = clinic.repeated_treatments(
        spark, write_clinic_tables(tmp_path, treatments=treatments)
    )
    assert to_tuples(duplicates_df) == [(5, 1, 2, 80)]


def test_stock_cover(spark, tmp_path):
    order_items = [
        (1, 1, 2, 50),
        (2, 2, 2, 4),
        (3, 2, 2, 3),
        (4, 2, 2, -9),
        (5, 2, 1, 100),
    ]
    source = write_shop_tables(
        tmp_path, shop_orders=[(1, 1, MAY), (2, 1, JUNE)], order_items=order_items
    )
    assert to_tuples(stock_cover(spark, source)) == [(2, 1, 5, 7, 2)]


def test_commission_and_status_reports_include_only_existing_orders(spark, tmp_path):
    price = Decimal("10.05")
    source = write_shop_tables(
        tmp_path,
        shop_orders=[(1, 1, NOON, "DELIVERED"), (2, 1, NOON, "Delivered ")],
        order_items=[(1, 1, 1, 1, price), (2, None, 1, 1, price), (3, 99, 1, 1, price)],
    )
    assert sorted(to_tuples(listings.order_commissions(spark, source))) == [
        (1, price, Decimal("1.01")),
        (2, 0, 0),
    ]
    assert to_tuples(listings.orders_with_status(spark, source), "order_id") == [(1,)]


def test_commission_reconciliation_detects_early_and_duplicate_charges(spark, tmp_path):
    next_day = NOON + timedelta(days=1)
    request_fields = {"vendor_id": 1, "sales_month": "2025-09"}
    source = write_shop_tables(
        tmp_path,
        make_request(1, "calculate_commission", next_day, **request_fields),
        make_request(2, "calculate_commission", NOON, **request_fields),
        shop_orders=[(1, 1, NOON), (2, 1, next_day), (3, 1, MAY)],
        order_items=[(n, n, 1, n, Decimal(100)) for n in (1, 2, 3)],
    )
    assert sorted(to_tuples(commission_reconciliation(spark, source))) == [
        (1, "2025-05", 30, 0, 0, None, -30),
        (1, "2025-09", 30, 2, 40, 10, 10),
    ]


def test_large_basket_is_counted_without_generating_all_pairs(spark, tmp_path):
    baskets = {1: range(100_000), 2: [1, 2, 2], 3: [1, 2, 3], 4: [4]}
    order_items = [
        (order_id, product_id)
        for order_id, product_ids in baskets.items()
        for product_id in product_ids
    ]
    source = write_tables(
        tmp_path,
        products=[(n,) for n in baskets[1]],
        shop_orders=[(n,) for n in baskets],
        order_items=[(n, *item) for n, item in enumerate(order_items)],
    )
    assert sorted(to_tuples(products_bought_together(spark, source))) == [
        (1, 2, 3, 3, 3, 4 / 3),
        (1, 3, 2, 3, 2, 4 / 3),
        (2, 3, 2, 3, 2, 4 / 3),
    ]


def test_product_change_log_records_versions_and_audit_entries(spark, tmp_path, output):
    source = write_shop_tables(
        tmp_path,
        make_request(1, "add_review", customer_id=2, product_id=2, rating=1),
        make_request(
            2,
            "add_review",
            customer_id=1,
            product_id=2,
            rating=4,
            comment_text="Digs well",
        ),
        make_request(
            3, "update_product", product_id=2, price=Decimal(900), quantity=10
        ),
        shop_orders=[(1, 1), (2, 2)],
        order_items=[(7, 1, 2, 4), (8, 2, 2, 3)],
    )

    versions_df = product_change_log(spark, source, output)

    assert sorted(to_tuples(versions_df)) == [
        (2, 1, "line", 7, 800, 1, Decimal("4.3"), 2, 1),
        (2, 2, "review", 2, 800, 1, 4, 2, 2),
        (2, 3, "update", 3, 900, 11, 4, 2, 3),
    ]
    output_tables = Tables(spark, output)
    assert (900, 11, 4) in to_multiset(
        output_tables["products"], "price", "stock_qty", "avg_rating"
    )
    assert to_tuples(output_tables["reviews"]) == [(1, 2, 1, 4, "Digs well", NOON)]
    assert to_tuples(output_tables["order_items"], "order_item_id") == [(7,)]
    assert to_multiset(output_tables["audit_log"], "user_id", "action") == {
        (2, "Update Product"): 3
    }
