"""Validate order lines against available stock and apply product updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.balance import with_guarded_balance
from daybook.operators.joins import flag_key_exists, update_rows
from daybook.operators.rows import validate_requests, to_outcome_rows
from daybook.operators.timeline import Timeline
from daybook.plans.marketplace.audit import audit_log, build_deduction_log
from daybook.schemas import ORDER_ITEMS, PRODUCTS
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

# Rejection message for a quantity that exceeds the available stock.
INSUFFICIENT_STOCK = "Insufficient stock"


def units() -> Column:
    """Return ``quantity`` cast to bigint, the type used for stock balances."""
    return F.col("quantity").cast("bigint")


def compute_running_stock(
    timeline: Timeline, needs: Column, change: Column
) -> DataFrame:
    """Add ``short`` and ``stock_after`` to each product's events, starting from ``stock_qty``."""
    balances = with_guarded_balance(timeline, F.col("stock_qty"), needs, change)
    return balances.withColumnRenamed("balance", "stock_after")


def decide_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``stock_after`` to order lines, processed in ``order_item_id`` order.

    A line is rejected only if it exceeds the remaining stock. Null stock never causes a rejection.
    """
    lines_with_stock = lines.join(
        products.select("product_id", "stock_qty"), "product_id", "left"
    )
    timeline = Timeline.of(lines_with_stock, ["product_id"], ["order_item_id"])
    running_stock = compute_running_stock(timeline, needs=units(), change=-units())
    is_accepted = (~F.col("short")).alias("accepted")
    return materialize(running_stock.select(*lines.columns, is_accepted, "stock_after"))


def closing_stock(events: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return each product's ``stock_qty`` after its last event."""
    return events.groupBy("product_id").agg(
        F.max_by("stock_after", order_by).alias("stock_qty")
    )


def deduct_stock(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduct stock for each order line in sequence, rejecting lines with insufficient stock.

    Writes the accepted lines, their audit entries, the products with their closing stock and each
    line's decision. Returns the decisions.
    """
    tables = Tables(spark, source)
    lines = decide_order_lines(tables.in_full(ORDER_ITEMS), tables["products"])
    accepted_lines = lines.where("accepted").drop("accepted", "stock_after")
    message = F.when(~F.col("accepted"), INSUFFICIENT_STOCK).alias("message")
    closing_balances = closing_stock(lines, "order_item_id")
    decisions = lines.select(
        "order_item_id", "product_id", "accepted", message, "stock_after"
    )
    output_tables = {
        "decisions": decisions,
        "order_items": accepted_lines,
        "products": update_rows(
            tables.in_full(PRODUCTS), closing_balances, "product_id"
        ),
    }
    changes = Changes(
        output_tables, added={"audit_log": build_deduction_log(accepted_lines, tables)}
    )
    return publish(spark, output, changes)["decisions"]


def decide_updates(tables: Tables) -> DataFrame:
    """Add ``accepted`` and ``reason`` to product update requests, rejecting unknown products."""
    requests = tables.requests("update_product")
    updates = flag_key_exists(requests, "product_id", tables["products"], "known")
    return validate_requests(updates, bad_product=~F.col("known")).drop("known")


def apply_product_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge vendors' price changes and stock deliveries into the products.

    Applies the latest price, even if null, and sums the quantities; any null quantity sets the
    stock to null. Writes the products and audit entries, and returns the products, each with
    its ``update_count``.
    """
    tables = Backlog(spark, source)
    requests = materialize(decide_updates(tables))
    stored_products = tables.in_full(PRODUCTS)
    updates = requests.groupBy("product_id").agg(
        F.count("*").alias("updates"),
        F.max_by("price", "seq").alias("last_price"),
        F.when(F.count("quantity") == F.count("*"), F.sum("quantity")).alias(
            "delivered"
        ),
    )
    has_updates = F.col("updates").isNotNull()
    stock_delta = F.when(has_updates, F.col("delivered")).otherwise(0)
    products = materialize(
        stored_products.join(updates, "product_id", "left")
        .withColumn(
            "price", F.when(has_updates, F.col("last_price")).otherwise(F.col("price"))
        )
        .withColumn("stock_qty", F.col("stock_qty") + stock_delta)
        .select(*stored_products.columns, F.zeroifnull("updates").alias("update_count"))
    )
    new_rows = {
        "audit_log": audit_log(tables, updates=requests),
        "outcomes": to_outcome_rows(requests),
    }
    publish(
        spark, output, Changes({"products": products.drop("update_count")}, new_rows)
    )
    return products.select(*PRODUCTS.columns, "update_count")
