"""Check marketplace job output against worked examples and the sequential reference model."""

from datetime import datetime
from decimal import Decimal

import pytest

from daybook.plans.marketplace import (
    audit,
    commissions,
    orders,
    payments,
    reviews,
    run,
    stock,
)
from daybook.plans.marketplace.listings import stock_snapshot
from daybook.plans.marketplace.reports import top_products
from daybook.schemas import AUDIT_LOG, DOMAINS
from daybook.sources.tables import Tables
from tests.one_by_one import MarketplaceModel
from tests.support import NOON, to_multiset, make_request, to_tuples, write_tables

# The users and shop in these tests are fictional.
SHOP_TABLES = {
    "shop_users": [(1, "Buyer", None, "Customer"), (2, "Owner", None, "Vendor")],
    "sellers": [(1, 2, "Corner Shop", Decimal("4.5"))],
    "products": [
        (1, 1, "Kettle", Decimal(250), 100, "Kitchen", Decimal("4.5")),
        (2, 1, "Spade", Decimal(800), 5, "Garden", Decimal("4.3")),
    ],
}


def order(seq, quantity, product_id=2, customer_id=1):
    return make_request(
        seq,
        "place_order",
        customer_id=customer_id,
        product_id=product_id,
        quantity=quantity,
    )


def write_shop_tables(tmp_path, *requests, name="source", **tables):
    return write_tables(tmp_path / name, requests=requests, **SHOP_TABLES | tables)


@pytest.mark.parametrize(
    "options, kettles_left, log",
    [
        (
            {},
            98,
            [(1, 2, "Update Product"), (2, 1, "PlaceOrder"), (3, 2, "Update Product")],
        ),
        ({"deductions": 2, "audit_updates": False}, 96, [(1, 1, "PlaceOrder")]),
    ],
)
def test_order_is_paid_reviewed_and_settled(
    spark, tmp_path, output, options, kettles_left, log
):
    payment = {
        "amount": Decimal(500),
        "pay_method": "card",
        "payment_status": "Completed",
    }
    source = write_shop_tables(
        tmp_path,
        order(1, 2, product_id=1),
        make_request(2, "add_payment", order_seq=1, **payment),
        make_request(3, "add_review", customer_id=1, product_id=1, rating=5),
        make_request(4, "calculate_commission", vendor_id=1, sales_month="2025-09"),
    )

    commissions_df = run.marketplace_run(spark, source, output, **options)

    def read_report(name):
        return to_tuples(spark.read.parquet(f"{output}/reports/{name}.parquet"))

    final_tables = Tables(spark, output)
    assert to_tuples(commissions_df) == [(4, "Corner Shop", "2025-09", 500, 50)]
    assert to_tuples(final_tables["shop_orders"]) == [(1, 1, NOON, "Placed")]
    assert to_tuples(final_tables["order_items"]) == [(1, 1, 1, 2, 250)]
    assert to_tuples(final_tables["payments"]) == [(1, 1, 500, "Card", "Completed")]
    assert (1, kettles_left, 5) in to_multiset(
        final_tables["products"], "product_id", "stock_qty", "avg_rating"
    )
    assert (
        sorted(to_tuples(final_tables["audit_log"], "log_id", "user_id", "action"))
        == log
    )
    assert to_tuples(commissions.vendor_monthly_commissions(spark, output)) == [
        ("Corner Shop", "2025-09", 500, 50)
    ]
    assert read_report("top_products") == [(1, "Kettle", 2)]
    assert read_report("top_customers") == [(1, "Buyer", 1, 500)]
    assert read_report("product_vendor_ratings") == [(1, "Kettle", "Corner Shop", 5)]


@pytest.mark.parametrize("deductions", [1, 2])
def test_full_run_matches_sequential_model(
    scattered, odd, odd_rows, output, deductions
):
    run.marketplace_run(scattered, odd, output, deductions)

    final_tables = Tables(scattered, output)
    model = MarketplaceModel(odd_rows, deductions=deductions)
    assert dict(to_tuples(final_tables["outcomes"], "seq", "reason")) == model.reasons
    for table in DOMAINS["marketplace"]:
        assert to_multiset(final_tables.read(table)) == to_multiset(
            model.rows(table.name)
        ), table.name


@pytest.mark.parametrize(
    "job, kinds, changed",
    [
        (
            orders.place_orders,
            "place_order",
            "products shop_orders order_items audit_log",
        ),
        (
            payments.place_and_pay_orders,
            "place_order",
            "products shop_orders order_items",
        ),
        (payments.record_payments, "add_payment", "payments"),
        (reviews.add_reviews, "add_review", "products reviews audit_log"),
        (commissions.calculate_commissions, "calculate_commission", "commissions"),
    ],
)
def test_single_request_kind_matches_sequential_model(
    spark, odd, odd_rows, output, job, kinds, changed
):
    job(spark, odd, output)

    final_tables = Tables(spark, odd, output)
    model = MarketplaceModel(odd_rows, kinds.split())
    for name in changed.split():
        assert to_multiset(final_tables[name]) == to_multiset(model.rows(name)), name


@pytest.mark.parametrize(
    "quantities, deductions, expected",
    [
        ([4, 3, 1], 1, [(True, 1), (False, 1), (True, 0)]),
        ([5, 0], 2, [(True, -5), (False, -5)]),
        ([-2, None, 99], 1, [(True, 7), (True, None), (True, None)]),
    ],
)
def test_order_decisions_with_five_units_in_stock(
    spark, tmp_path, quantities, deductions, expected
):
    tables = Tables(
        spark,
        write_shop_tables(tmp_path, *[order(*pair) for pair in enumerate(quantities)]),
    )
    decisions_df = orders.decide_orders(
        tables.requests("place_order"), tables, deductions
    )
    assert to_tuples(decisions_df.orderBy("seq"), "accepted", "stock_after") == expected


def test_checkout_links_payments_to_new_order_ids(spark, tmp_path, output):
    payment_requests = [
        make_request(seq, "add_payment", order_seq=order_seq)
        for seq, order_seq in [(1, 2), (5, 4), (6, 3)]
    ]
    source = write_shop_tables(
        tmp_path,
        order(2, 3),
        order(3, 3),
        order(4, 2),
        *payment_requests,
        shop_orders=[(40,)],
    )

    decisions_df = payments.place_and_pay_orders(spark, source, output)

    assert dict(to_tuples(decisions_df, "seq", "reason")) == {
        1: "bad_order",
        5: None,
        6: "bad_order",
    }
    assert to_tuples(Tables(spark, output)["payments"], "payment_id", "order_id") == [
        (1, 42)
    ]


def test_closing_stock_equals_opening_stock_minus_accepted_quantities(
    scattered, odd, odd_rows, output
):
    stock.deduct_stock(scattered, odd, output)

    final_tables = Tables(scattered, output)
    expected = {
        product["product_id"]: product["stock_qty"] for product in odd_rows["products"]
    }
    for product_id, quantity in to_tuples(
        final_tables["order_items"], "product_id", "quantity"
    ):
        if expected.get(product_id) is not None:
            expected[product_id] = (
                None if quantity is None else expected[product_id] - quantity
            )
    assert (
        dict(to_tuples(final_tables["products"], "product_id", "stock_qty")) == expected
    )


def test_restock_quantity_and_price_apply_only_to_later_orders(spark, tmp_path, output):
    restock = make_request(
        2, "update_product", product_id=2, price=Decimal(900), quantity=10
    )
    source = write_shop_tables(tmp_path, order(1, 6), restock, order(3, 6))

    decisions_df = orders.orders_with_restocks(spark, source, output)

    assert sorted(to_tuples(decisions_df)) == [
        (1, False, "insufficient_stock", None, 5),
        (3, True, None, 900, 9),
    ]
    products_df = Tables(spark, output)["products"]
    assert to_multiset(products_df, "price", "stock_qty") == to_multiset(
        [(250, 100), (900, 9)]
    )


def test_refreshing_ratings_preserves_other_columns(spark, odd, output):
    reviews.refresh_product_ratings(spark, odd, output)
    before_df, after_df = (
        Tables(spark, folder)["products"] for folder in (odd, output)
    )
    assert to_multiset(after_df) != to_multiset(before_df)
    assert to_multiset(after_df.drop("avg_rating")) == to_multiset(
        before_df.drop("avg_rating")
    )


def test_audit_log_ids_continue_from_previous_job(spark, odd, odd_rows, output):
    first_log_df = audit.audit_product_updates(spark, odd, output)
    reviews.add_reviews(spark, [odd, output], f"{output}-2")

    assert to_multiset(Tables(spark, output)["audit_log"]) == to_multiset(
        first_log_df, *AUDIT_LOG.columns
    )
    full_log_df = Tables(spark, output, f"{output}-2")["audit_log"]
    expected_count = first_log_df.count() + len(
        MarketplaceModel(odd_rows, ["add_review"]).rows("audit_log")
    )
    assert sorted(to_tuples(full_log_df, "log_id")) == [
        (n + 1,) for n in range(expected_count)
    ]


@pytest.mark.parametrize("job", [stock.deduct_stock, reviews.refresh_product_ratings])
def test_stock_and_rating_changes_are_logged_with_owner_user_id(
    spark, tmp_path, output, job
):
    source = write_shop_tables(
        tmp_path,
        *[
            make_request(n, "add_review", customer_id=1, product_id=2, rating=n)
            for n in (4, 5, 6)
        ],
        shop_orders=[(1, 1)],
        order_items=[(1, 1, 2, 4), (2, 1, 2, 3), (3, 1, 2, 1)],
    )
    job(spark, source, output)
    log = to_tuples(Tables(spark, output)["audit_log"], "log_id", "user_id", "action")
    assert sorted(log) == [(1, 2, "Update Product"), (2, 2, "Update Product")]


def test_rerunning_month_close_overwrites_only_that_month(spark, tmp_path, output):
    shop_orders = [
        (1, 1, datetime(2025, 5, 31, 23, 59, 59)),
        (2, 1, datetime(2025, 6, 1), "Cancelled"),
    ]
    lines = [(1, 1, 1, 1, Decimal("7.00")), (2, 2, 1, 1, Decimal("10.05"))]
    source = write_shop_tables(tmp_path, shop_orders=shop_orders, order_items=lines)
    updated_lines = [*lines, (3, 1, 1, 1, Decimal(90)), (4, 2, 1, -2, Decimal("10.05"))]
    updated_source = write_shop_tables(
        tmp_path, name="late", shop_orders=shop_orders, order_items=updated_lines
    )

    assert commissions.read_settlements(spark, output).count() == 0
    commissions.close_vendor_month(spark, source, output, "2025-05")
    june_df = commissions.close_vendor_month(spark, source, output, "2025-06")
    commissions.close_vendor_month(spark, updated_source, output, "2025-06")

    assert to_tuples(june_df) == [(1, "2025-06", 1, Decimal("10.05"), Decimal("1.01"))]
    assert sorted(to_tuples(commissions.read_settlements(spark, output))) == [
        (1, "2025-05", 1, Decimal("7.00"), Decimal("0.70")),
        (1, "2025-06", 2, Decimal("-10.05"), Decimal("-1.01")),
    ]


def test_top_products_breaks_ties_by_lowest_id(spark, tmp_path):
    ids = range(6, 0, -1)
    source = write_shop_tables(
        tmp_path, products=[(n,) for n in ids], order_items=[(n, 1, n, 3) for n in ids]
    )
    assert to_tuples(top_products(spark, source), "product_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_stock_snapshot_has_single_timestamp(spark, tmp_path):
    source = write_shop_tables(tmp_path)
    assert to_multiset(stock_snapshot(spark, source, str(NOON))) == to_multiset(
        [(1, 100, NOON), (2, 5, NOON)]
    )
    [(timestamp,)] = to_multiset(stock_snapshot(spark, source, "now"), "counted_at")
    assert timestamp.microsecond == 0 and abs(timestamp - datetime.now()).days < 2


def test_restocks_with_null_unknown_and_untouched_products(scattered, tmp_path, output):
    def make_update(seq, product_id, price, quantity):
        change = {"product_id": product_id, "price": price, "quantity": quantity}
        return make_request(0, "update_product", **change) | {"seq": seq}

    products = [(key, 1, None, Decimal(9), 1) for key in (None, 1, 2)]
    requests = [
        *(make_update(None, 2, 4, 2), order(1, 3), order(1, 3), order(2, 1)),
        *(
            make_update(3, 7, 5, 1),
            order(4, 1, 7),
            make_update(5, None, 5, 1),
            order(6, 2, None, None),
        ),
        *(make_update(7, 2, None, 5), order(8, 1, customer_id=99), order(9, 1)),
    ]
    source = write_shop_tables(tmp_path, *requests, products=products)

    decisions_df = orders.orders_with_restocks(scattered, source, output)

    assert sorted(
        to_tuples(decisions_df, "seq", "reason", "item_price", "stock_after")
    ) == [
        (1, None, 4, 0),
        (2, "insufficient_stock", None, 0),
        (4, "bad_product", None, None),
        (6, None, None, None),
        (8, "bad_customer", None, 5),
        (9, None, None, 4),
    ]
    final_tables = Tables(scattered, source, output)
    expected_products = [(None, 9, 1), (1, 9, 1), (2, None, 4)]
    assert to_multiset(
        final_tables["products"], "product_id", "price", "stock_qty"
    ) == to_multiset(expected_products)
    expected_accepted = [(None, None), (1, 1), (6, 2), (7, None), (9, 3)]
    assert to_multiset(
        final_tables["outcomes"].where("accepted"), "seq", "new_id"
    ) == to_multiset(expected_accepted)
    assert (
        final_tables["outcomes"].count() == 10
        and final_tables["audit_log"].count() == 7
    )


def test_restocks_apply_order_once_per_duplicate_product_row(spark, tmp_path):
    source = write_shop_tables(
        tmp_path, order(1, 2), products=SHOP_TABLES["products"] * 2
    )
    decisions_df = orders.orders_with_restocks(spark, source)
    assert sorted(to_tuples(decisions_df, "item_price", "stock_after")) == [
        (800, 1),
        (800, 3),
    ]
