"""Order placement and validation against available stock."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import (
    flag_key_exists,
    look_up,
    force_reshuffle,
    union_by_name,
    update_rows,
)
from daybook.operators.rows import (
    conform_to_table,
    validate_requests,
    if_accepted,
    to_outcome_rows,
)
from daybook.operators.timeline import Timeline, assign_ids
from daybook.plans.marketplace.audit import audit_log
from daybook.plans.marketplace.stock import (
    INSUFFICIENT_STOCK,
    closing_stock,
    compute_running_stock,
    units,
)
from daybook.schemas import ARGUMENTS, ORDER_ITEMS, SHOP_ORDERS, TOTAL
from daybook.session import run_concurrently
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables


def _build_order_timeline(
    requests: DataFrame, tables: Tables, opening_rows: bool = False
) -> Timeline:
    """Build a per-product timeline in ``seq`` order, with stock, price and validation flags.

    ``opening_rows`` avoids the product join for callers that already forward-fill values. Each
    product's stock and price are then on a leading row with a null ``kind``, and only that row
    has ``bad_product`` set to false. Falls back to the join if there are duplicate product ids.
    """
    products = tables["products"].select(
        "product_id",
        "stock_qty",
        F.col("price").alias("item_price"),
        F.lit(True).alias("listed"),
    )
    flagged = flag_key_exists(
        requests, "customer_id", tables["shop_users"], "registered"
    )
    if opening_rows and _is_unique(products, "product_id"):
        events = union_by_name([flagged, products.dropna(subset="product_id")])
        sort_cols = ["seq", "kind"]
    else:
        events = flagged.join(products, "product_id", "left")
        sort_cols = ["seq"]
    flagged_events = events.select(
        *requests.columns,
        "stock_qty",
        "item_price",
        (F.col("customer_id").isNotNull() & ~F.col("registered")).alias("bad_customer"),
        (F.col("product_id").isNotNull() & F.col("listed").isNull()).alias(
            "bad_product"
        ),
    )
    return Timeline.of(flagged_events, ["product_id"], sort_cols)


def _is_unique(df: DataFrame, column: str) -> bool:
    return df.agg(F.count(column) == F.count_distinct(column)).first()[0]


def _compute_stock_change(deductions: int = 1) -> Column:
    """Return a request's stock delta, assuming sufficient stock. Zero for unknown customers."""
    return F.when(F.col("bad_customer"), 0).otherwise(-deductions * units())


def _add_order_decisions(running_stock: DataFrame) -> DataFrame:
    return validate_requests(
        running_stock,
        insufficient_stock=F.col("short"),
        bad_customer=F.col("bad_customer"),
        bad_product=F.col("bad_product"),
    ).withColumn("message", F.when(F.col("short"), INSUFFICIENT_STOCK))


def decide_orders(
    requests: DataFrame, tables: Tables, deductions: int = 1
) -> DataFrame:
    """Add ``accepted``, ``reason``, ``message``, ``item_price`` and ``stock_after`` to orders.

    Null customer or product ids are allowed; unknown ids are rejected. ``deductions=2`` deducts
    each quantity twice, matching systems that decrement stock for both the order and its line.
    """
    if deductions < 1:
        raise ValueError(f"deductions must be at least 1, not {deductions}")
    running_stock = compute_running_stock(
        _build_order_timeline(requests, tables),
        units(),
        _compute_stock_change(deductions),
    )
    return _add_order_decisions(running_stock).select(
        *requests.columns,
        "accepted",
        "reason",
        "message",
        if_accepted("item_price"),
        "stock_after",
    )


def decide_order_requests(
    requests: DataFrame,
    tables: Tables,
    deductions: int = 1,
    last_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Validate order requests and assign an ``order_id`` and ``order_item_id`` to accepted ones.

    Pass ``last_ids`` to reuse the two tables' precomputed maximum ids, keyed by table name.
    """

    def get_last_id(name: str) -> int:
        return tables.last_id(name) if last_ids is None else last_ids[name]

    validated, last_order_id, last_line_id = run_concurrently(
        tables.spark,
        lambda: decide_orders(requests.drop("kind"), tables, deductions),
        lambda: get_last_id("shop_orders"),
        lambda: get_last_id("order_items"),
    )
    orders_with_ids = assign_ids(
        validated,
        ["seq"],
        F.col("accepted"),
        order_id=last_order_id,
        order_item_id=last_line_id,
    )
    return orders_with_ids.withColumn("kind", F.lit("place_order"))


def build_orders_and_lines(orders: DataFrame) -> dict[str, DataFrame]:
    """Build one "Placed" order and one order line per accepted request, keyed by table name."""
    accepted = orders.where("accepted")
    return {
        table.name: conform_to_table(table, accepted)
        for table in (SHOP_ORDERS, ORDER_ITEMS)
    }


def apply_stock_deductions(orders: DataFrame, tables: Tables) -> DataFrame:
    """Return all products, updated with the closing stock from the validated orders."""
    return update_rows(tables.in_full("products"), closing_stock(orders), "product_id")


def place_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    deductions: int = 1,
    audit_updates: bool = True,
) -> DataFrame:
    """Process order requests against available stock, in ``seq`` order.

    Rejected requests consume no stock, so a later, smaller order can still succeed. Writes the
    products, the new orders, lines and audit entries, and the per-request decisions. Returns
    the decisions.
    """
    tables = Backlog(spark, source)
    orders = decide_order_requests(tables.requests("place_order"), tables, deductions)
    audit_entries = audit_log(
        tables,
        orders.where("accepted"),
        deductions=deductions,
        audit_updates=audit_updates,
    )
    decisions = orders.select(
        "seq",
        "accepted",
        "reason",
        "message",
        "order_id",
        "order_item_id",
        "item_price",
        "stock_after",
    )
    changes = Changes(
        whole={
            "decisions": decisions,
            "products": apply_stock_deductions(orders, tables),
        },
        added={
            **build_orders_and_lines(orders),
            "audit_log": audit_entries,
            "outcomes": to_outcome_rows(orders, "order_id"),
        },
    )
    return publish(spark, output, changes)["decisions"]


def _decide_with_restocks(requests: DataFrame, tables: Tables) -> DataFrame:
    """Validate orders and product updates together, with ``item_price`` as of each request."""
    is_opening = F.isnull("kind")
    is_order = F.col("kind") == "place_order"
    has_product = F.col("product_id").isNotNull()
    timeline = _build_order_timeline(requests, tables, opening_rows=True)
    running_stock = compute_running_stock(
        timeline,
        needs=F.when(is_order, units()),
        change=F.when(is_opening, 0)
        .when(is_order, _compute_stock_change())
        .otherwise(units()),
    )
    price = (
        F.when(is_opening, F.col("item_price")).otherwise(F.col("price")).alias("price")
    )
    forward_filled = timeline.running_maxima(
        running_stock,
        listed=has_product & ~F.col("bad_product"),
        repriced=F.when(is_opening | ~is_order, F.struct(~is_opening, "seq", price)),
    )
    was_repriced = F.col("listed") & F.isnotnull("repriced")
    resolved_cols = {
        "item_price": F.when(was_repriced, F.col("repriced.price")).otherwise(
            F.col("item_price")
        ),
        "bad_customer": is_order & F.col("bad_customer"),
        "bad_product": ~F.col("listed") & (has_product | ~is_order),
    }
    return _add_order_decisions(
        forward_filled.where(~is_opening).withColumns(resolved_cols)
    )


def orders_with_restocks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process orders interleaved with restocks and price changes.

    Each order uses the price in effect at request time and is not retried after a restock.
    Writes the products with their final price and stock, the new orders, lines and audit entries,
    and the order decisions. Returns the decisions.
    """
    tables = Backlog(spark, source)
    requests = tables.requests("place_order", "update_product")
    is_order = F.col("kind") == "place_order"
    is_placed = is_order & F.col("accepted")
    line_cols = ["seq", *ARGUMENTS["place_order"], "item_price"]
    events = materialize(
        _decide_with_restocks(requests, tables).select(
            *line_cols, "stock_after", "kind", "accepted", "reason", "message"
        )
    )
    last_ids = {
        table.key: tables.last_id(table.name) for table in (SHOP_ORDERS, ORDER_ITEMS)
    }
    # Only accepted orders need ids, so filter before shuffling back into seq order.
    orders = assign_ids(
        events.where(is_placed).select(line_cols), ["seq"], **last_ids
    ).withColumns({"kind": F.lit("place_order"), "accepted": F.lit(True)})
    product_updates = events.groupBy("product_id").agg(
        F.max_by("item_price", "seq").alias("price"),
        F.max_by("stock_after", "seq").alias("stock_qty"),
    )
    full_tables = {
        "decisions": events.where(is_order).select(
            "seq", "accepted", "reason", if_accepted("item_price"), "stock_after"
        ),
        "products": update_rows(
            tables.in_full("products"), product_updates, "product_id"
        ),
    }
    new_rows = {
        **build_orders_and_lines(orders),
        "audit_log": audit_log(
            tables, orders, events.where(~is_order & F.col("accepted"))
        ),
        "outcomes": to_outcome_rows(
            union_by_name([orders, events.where(~is_placed)]), "order_id"
        ),
    }
    return publish(spark, output, Changes(full_tables, new_rows))["decisions"]


def double_deduction_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare accepted orders and closing stock per product under single and double deduction.

    Useful for explaining stock discrepancies when migrating to a single deduction from a system
    that decrements stock for both the order and its line.
    """
    tables = Backlog(spark, source)
    requests = tables.requests(
        "place_order", columns=["customer_id", "product_id", "quantity"]
    )
    timeline = _build_order_timeline(requests.drop("kind"), tables)

    def simulate(deductions: int, suffix: str) -> DataFrame:
        return (
            _add_order_decisions(
                compute_running_stock(
                    timeline, units(), _compute_stock_change(deductions)
                )
            )
            .groupBy("product_id")
            .agg(
                F.count_if("accepted").alias(f"accepted_{suffix}"),
                F.max_by("stock_after", "seq").alias(f"closing_{suffix}"),
            )
        )

    once, twice = run_concurrently(
        spark, lambda: simulate(1, "once"), lambda: simulate(2, "twice")
    )
    stock_if_no_orders = F.when(F.col("accepted_once").isNull(), F.col("stock_qty"))
    return (
        tables["products"]
        .join(once.join(twice, "product_id"), "product_id", "left")
        .select(
            "product_id",
            F.zeroifnull("accepted_once").alias("accepted_once"),
            stock_if_no_orders.otherwise(F.col("closing_once")).alias("closing_once"),
            F.zeroifnull("accepted_twice").alias("accepted_twice"),
            stock_if_no_orders.otherwise(F.col("closing_twice")).alias("closing_twice"),
        )
    )


def stockout_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Report each product's first stockout and the valid demand rejected for insufficient stock."""
    tables = Backlog(spark, source)
    timeline = _build_order_timeline(
        tables.requests("place_order").drop("kind"), tables
    )
    valid_requests = materialize(
        compute_running_stock(timeline, units(), _compute_stock_change())
        .where(~F.col("bad_customer"))
        .select("product_id", "seq", "called_at", "quantity", "short")
    )
    stockouts = (
        valid_requests.where("short")
        .groupBy("product_id")
        .agg(
            F.min("seq").alias("first_refusal"),
            F.min_by("called_at", "seq").alias("first_refused_at"),
            F.count("*").alias("refused_requests"),
            F.sum("quantity").alias("refused_units"),
        )
    )
    accepted_after_stockout = (
        look_up(
            valid_requests.where(~F.col("short")), stockouts, "product_id", how="inner"
        )
        .where(F.col("seq") > F.col("first_refusal"))
        .groupBy(force_reshuffle("product_id"))
        .count()
    )
    return (
        stockouts.join(accepted_after_stockout, "product_id", "left")
        .join(tables["products"], "product_id")
        .select(
            "product_id",
            "vendor_id",
            "first_refused_at",
            "refused_requests",
            "refused_units",
            (F.col("refused_units") * F.col("price")).cast(TOTAL).alias("lost_sales"),
            F.zeroifnull("count").alias("accepted_afterwards"),
        )
    )
