"""Marketplace streaming jobs: stock, ratings, audit log, commissions and payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import commission
from daybook.functions.ratings import (
    RATING_AGG_COLUMNS,
    bad_rating,
    mean_rating,
    rating_aggregates,
)
from daybook.functions.times import seconds_between
from daybook.operators.joins import add_to_totals, get_updated_rows
from daybook.plans.marketplace.audit import build_update_entries
from daybook.plans.marketplace.commissions import (
    SETTLEMENTS,
    VENDOR_MONTH,
    aggregate_monthly_sales,
    get_sales_lines,
)
from daybook.plans.marketplace.reviews import CUSTOMER_PRODUCT_KEY, get_stored_purchases
from daybook.plans.marketplace.stock import decide_order_lines, closing_stock
from daybook.schemas import AUDIT_LOG, ID, ORDER_ITEMS, PRODUCTS, REQUESTS, Field, Table
from daybook.sources.folders import materialize
from daybook.sources.output import Changes
from daybook.sources.tables import Source, Tables
from daybook.streaming.job import StreamJob, deduplicate_requests, filter_to_key_range

# Maximum time between an order request and its payment request, measured on called_at.
PAYMENT_WINDOW = timedelta(hours=24)

# Stock admission state: order line decisions and remaining stock per product.
LINE_DECISIONS = Table(
    "line_decisions",
    Field("order_item_id", ID),
    Field("product_id", ID),
    Field("accepted", "boolean"),
    Field("stock_after", "bigint"),
)
STOCK_LEVELS = Table("stock_levels", *PRODUCTS.pick("product_id", "stock_qty"))

# Ratings state: purchases eligible for review, processed reviews and rating aggregates.
PURCHASES = Table(
    "purchases",
    *REQUESTS.pick(*CUSTOMER_PRODUCT_KEY),
    identity=list(CUSTOMER_PRODUCT_KEY),
)
SEEN_REVIEWS = Table("seen_reviews", Field("seq", ID))
RATING_TALLIES = Table(
    "rating_tallies",
    Field("product_id", ID),
    *[Field(name, "bigint") for name in RATING_AGG_COLUMNS],
)

# Streamed audit entries are keyed by request seq, since a gapless ID would depend on arrival order.
UPDATE_LOG = Table("product_audit_log", Field("seq", ID), *AUDIT_LOG.fields[1:])

# Payment matching state: orders and payments received so far, and the matched pairs.
_CHECKOUT_COLUMNS = ("order_seq", *CUSTOMER_PRODUCT_KEY, "amount", "payment_status")
CHECKOUT_REQUESTS = Table(
    "checkout_requests", *REQUESTS.pick("seq", "kind", "called_at", *_CHECKOUT_COLUMNS)
)
ORDER_PAYMENTS = Table(
    "order_payments",
    Field("payment_seq", ID),
    *REQUESTS.pick(*_CHECKOUT_COLUMNS),
    Field("wait_seconds", "bigint"),
)


def _initialize_stock(tables: Tables) -> Changes:
    return Changes(
        whole={STOCK_LEVELS.name: tables["products"].select(STOCK_LEVELS.columns)}
    )


def _allocate_stock(batch: DataFrame, tables: Tables) -> Changes:
    decisions = decide_order_lines(batch, tables.read(STOCK_LEVELS))
    return Changes(
        added={LINE_DECISIONS.name: decisions.select(LINE_DECISIONS.columns)},
        updated={
            STOCK_LEVELS: closing_stock(
                decisions.dropna(subset="product_id"), "order_item_id"
            )
        },
    )


STOCK_ADMISSION = StreamJob(
    ORDER_ITEMS,
    _allocate_stock,
    columns=("order_item_id", "product_id", "quantity"),
    opening=_initialize_stock,
)


def stream_stock_admission(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Accept or reject incoming order lines based on remaining stock and return the decisions."""
    return STOCK_ADMISSION.replay(spark, source, output, deliveries).read(
        LINE_DECISIONS
    )


def _initialize_ratings(tables: Tables) -> Changes:
    """Precompute distinct customer-product purchases to avoid scanning all orders in each batch."""
    purchases = get_stored_purchases(tables).distinct()
    return Changes(
        whole={PRODUCTS.name: tables.in_full(PRODUCTS), PURCHASES.name: purchases}
    )


def _update_ratings(batch: DataFrame, tables: Tables) -> Changes:
    requests = materialize(
        deduplicate_requests(batch.where(~bad_rating()), tables.read(SEEN_REVIEWS))
    )
    reviews = requests.join(tables.read(PURCHASES), list(CUSTOMER_PRODUCT_KEY))
    batch_totals = reviews.groupBy("product_id").agg(*rating_aggregates())
    totals = materialize(
        add_to_totals(tables.read(RATING_TALLIES), batch_totals, ["product_id"])
    )
    ratings = totals.select("product_id", mean_rating(1).alias("avg_rating"))
    updated_products = get_updated_rows(tables["products"], ratings, "product_id")
    return Changes(
        added={SEEN_REVIEWS.name: requests.select("seq")},
        updated={RATING_TALLIES: totals, PRODUCTS: updated_products},
    )


PRODUCT_RATINGS = StreamJob(
    REQUESTS,
    _update_ratings,
    kinds=("add_review",),
    columns=("seq", *CUSTOMER_PRODUCT_KEY, "rating"),
    opening=_initialize_ratings,
)


def stream_product_ratings(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Update average ratings as verified buyers' reviews arrive and return the reviewed products."""
    tables = PRODUCT_RATINGS.replay(spark, source, output, deliveries)
    return (
        tables.read(RATING_TALLIES)
        .join(tables["products"], "product_id")
        .select("product_id", "review_count", "rating_count", "avg_rating")
    )


def _audit_product_updates(batch: DataFrame, tables: Tables) -> Changes:
    entries = build_update_entries(
        deduplicate_requests(batch, tables.read(UPDATE_LOG)), tables
    )
    return Changes(added={UPDATE_LOG.name: entries})


PRODUCT_AUDIT = StreamJob(
    REQUESTS,
    _audit_product_updates,
    kinds=("update_product",),
    columns=("seq", "called_at", "product_id"),
)


def stream_product_audit(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Log each incoming product update, attributed to the vendor's owner, and return the log."""
    return PRODUCT_AUDIT.replay(spark, source, output, deliveries).read(UPDATE_LOG)


def _update_settlements(batch: DataFrame, tables: Tables) -> Changes:
    lines = get_sales_lines(
        tables, batch, filter_to_key_range(tables["shop_orders"], batch, "order_id")
    )
    monthly_sales = aggregate_monthly_sales(lines).join(
        tables["sellers"], "vendor_id", "semi"
    )
    totals = add_to_totals(tables.read(SETTLEMENTS), monthly_sales, VENDOR_MONTH)
    settlements = totals.withColumn("commission_amount", commission("total_sales"))
    return Changes(updated={SETTLEMENTS: settlements})


VENDOR_COMMISSIONS = StreamJob(
    ORDER_ITEMS, _update_settlements, columns=tuple(ORDER_ITEMS.columns[1:])
)


def stream_vendor_commissions(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Incrementally update each vendor's monthly sales and commission as order lines arrive.

    A late-arriving line updates its original month. Commission is always recomputed from the full
    monthly total.
    """
    return VENDOR_COMMISSIONS.replay(spark, source, output, deliveries).read(
        SETTLEMENTS
    )


def _join_payments_to_orders(
    payment_side: DataFrame, order_side: DataFrame
) -> DataFrame:
    """Join payments to their orders, keeping those made within PAYMENT_WINDOW after the order."""
    payments = payment_side.where(F.col("kind") == "add_payment").select(
        F.col("seq").alias("payment_seq"),
        "order_seq",
        "called_at",
        "amount",
        "payment_status",
    )
    orders = order_side.where(F.col("kind") == "place_order").select(
        F.col("seq").alias("order_seq"),
        F.col("called_at").alias("ordered_at"),
        *CUSTOMER_PRODUCT_KEY,
    )
    wait_seconds = seconds_between(F.col("ordered_at"), F.col("called_at"))
    return (
        payments.join(orders, "order_seq")
        .where(wait_seconds.between(0, int(PAYMENT_WINDOW.total_seconds())))
        .withColumn("wait_seconds", wait_seconds.cast("bigint"))
        .select(ORDER_PAYMENTS.columns)
    )


def _match_payments(batch: DataFrame, tables: Tables) -> Changes:
    """Emit each order-payment pair in the first batch in which both requests are available."""
    window_start = batch.select(F.min("called_at") - F.lit(PAYMENT_WINDOW)).scalar()
    window_end = batch.select(F.max("called_at") + F.lit(PAYMENT_WINDOW)).scalar()
    seen_requests = tables.read(CHECKOUT_REQUESTS)
    candidates = seen_requests.where(
        F.col("called_at").between(window_start, window_end)
    )
    is_matchable = (F.col("kind") == "place_order") | F.col("order_seq").isNotNull()
    new_requests = materialize(
        deduplicate_requests(batch.where(is_matchable), seen_requests)
    )
    pairs = _join_payments_to_orders(
        new_requests, new_requests.unionByName(candidates)
    ).union(_join_payments_to_orders(candidates, new_requests))
    return Changes(
        added={CHECKOUT_REQUESTS.name: new_requests, ORDER_PAYMENTS.name: pairs}
    )


PAYMENT_MATCHING = StreamJob(
    REQUESTS,
    _match_payments,
    kinds=("place_order", "add_payment"),
    columns=tuple(CHECKOUT_REQUESTS.columns),
)


def stream_order_payments(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Match payments made within 24 hours after their order request and return the pairs.

    Orders and payments may arrive out of order and arbitrarily late.
    """
    return PAYMENT_MATCHING.replay(spark, source, output, deliveries).read(
        ORDER_PAYMENTS
    )
