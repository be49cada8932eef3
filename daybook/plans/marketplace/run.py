"""Marketplace pipeline: apply orders, payments, reviews and commissions in request order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import union_by_name
from daybook.operators.rows import conform_to_table, to_outcome_rows
from daybook.plans.increments import IncrementalJob
from daybook.plans.marketplace import commissions, orders, payments, reports, reviews
from daybook.plans.marketplace.audit import audit_log
from daybook.plans.marketplace.commissions import TRACED_COMMISSIONS
from daybook.plans.marketplace.history import OrderHistory
from daybook.schemas import AUDIT_LOG, DOMAINS, OUTCOMES, PART_MONTH
from daybook.session import run_concurrently
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish, partition_by_month
from daybook.sources.tables import Backlog, Source, Tables

KINDS = ("place_order", "add_payment", "add_review", "calculate_commission")


def marketplace_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    deductions: int = 1,
    audit_updates: bool = True,
) -> DataFrame:
    """Apply all orders, payments, reviews and commission requests; return the commission report.

    Each request sees the orders placed before it. Writes the nine marketplace tables and each
    request's outcome, plus the product, commission, customer and rating reports under ``reports``.
    """
    tables = Backlog(spark, source)
    output_tables = (*DOMAINS["marketplace"], OUTCOMES)
    changes, initial_tables = run_concurrently(
        spark,
        lambda: _apply_requests(tables, deductions, audit_updates),
        lambda: {table.name: tables.in_full(table) for table in output_tables},
    )
    appended_tables = {
        name: union_by_name([initial_tables[name], df])
        for name, df in changes.added.items()
    }
    final_tables = initial_tables | changes.whole | appended_tables
    output_dir = publish(spark, output, Changes(whole=final_tables)).folder
    published_reports = publish(
        spark, f"{output_dir}/reports", Changes(whole=_build_reports(spark, output_dir))
    )
    return published_reports["vendor_monthly_commissions"]


def _apply_requests(
    tables: Backlog,
    deductions: int = 1,
    audit_updates: bool = True,
    opening: OrderHistory | None = None,
) -> Changes:
    """Compute table changes for the backlog's order, payment, review and commission requests.

    In an incremental run, ``opening`` is the order history as of the start of the run.
    """
    history = OrderHistory.of(tables) if opening is None else opening.continued(tables)
    order_decisions = orders.decide_order_requests(
        tables.requests("place_order"), tables, deductions, history.last_ids
    )
    # Payments reference request-created orders by the request's seq rather than by order ID, so
    # decisions do not depend on run boundaries.
    stored_orders = tables["shop_orders"].join(
        payments.get_previously_placed_orders(tables), "order_id", "left_anti"
    )

    def process_payments() -> DataFrame:
        requests = materialize(tables.requests("add_payment"))
        stored_order_payments = payments.match_to_stored_orders(requests, stored_orders)
        new_order_payments = payments.match_to_new_orders(
            requests, order_decisions, tables
        )
        return payments.decide_payments(
            union_by_name([stored_order_payments, new_order_payments]), tables
        )

    def process_reviews_and_audit_log() -> tuple[DataFrame, DataFrame]:
        purchases = reviews.get_all_purchases(
            tables, order_decisions, stored=history.purchases
        )
        decisions = reviews.process_review_requests(tables, purchases)
        events = order_decisions.where("accepted"), decisions.where("accepted")
        return decisions, audit_log(tables, *events, deductions, audit_updates)

    (
        payment_decisions,
        (review_decisions, audit_entries),
        commission_decisions,
        products,
    ) = run_concurrently(
        tables.spark,
        process_payments,
        process_reviews_and_audit_log,
        lambda: commissions.decide_commissions(
            tables, order_decisions, stored=history.sales
        ),
        lambda: orders.apply_stock_deductions(order_decisions, tables),
    )
    decisions_by_id_col = {
        "order_id": order_decisions,
        "payment_id": payment_decisions,
        "review_id": review_decisions,
        "commission_id": commission_decisions,
    }
    return Changes(
        whole={
            "products": reviews.update_product_ratings(
                products, review_decisions.where("accepted"), tables
            )
        },
        added={
            **orders.build_orders_and_lines(order_decisions),
            "payments": payments.build_payment_rows(payment_decisions),
            "reviews": reviews.build_review_rows(
                review_decisions.where("accepted"), tables
            ),
            "commissions": conform_to_table(
                TRACED_COMMISSIONS, commission_decisions.where("accepted")
            ),
            "audit_log": audit_entries,
            "outcomes": union_by_name(
                to_outcome_rows(df, id_col)
                for id_col, df in decisions_by_id_col.items()
            ),
        },
    )


def _build_reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    final_tables = Tables(spark, tables_dir)
    return {
        "top_products": reports.top_products(spark, tables_dir),
        "vendor_monthly_commissions": commissions.build_commission_report(
            final_tables.read(TRACED_COMMISSIONS), final_tables["sellers"], "seq"
        ),
        "top_customers": reports.top_customers(spark, tables_dir),
        "product_vendor_ratings": reports.product_vendor_ratings(spark, tables_dir),
    }


def audit_trail(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the audit log for all orders and reviews, partitioned by month, and return it.

    Includes the resulting product updates: stock deductions and new ratings.
    """
    tables = Backlog(spark, source)
    accepted_orders = materialize(
        orders.decide_orders(tables.requests("place_order").drop("kind"), tables)
        .where("accepted")
        .select("seq", "called_at", *reviews.CUSTOMER_PRODUCT_KEY, "accepted")
    )
    requests = tables.requests("add_review", columns=reviews.RATING_COLUMNS)
    review_decisions = reviews.decide_reviews(
        requests, reviews.get_all_purchases(tables, accepted_orders)
    )
    new_entries = audit_log(tables, accepted_orders, review_decisions.where("accepted"))
    partitioned_log = partition_by_month(
        union_by_name([new_entries, tables.in_full(AUDIT_LOG)]), AUDIT_LOG
    )
    return publish(spark, output, Changes(whole={"audit_log": partitioned_log}))[
        "audit_log"
    ].drop(PART_MONTH)


def _apply_orders(tables: Backlog) -> Changes:
    order_decisions = orders.decide_order_requests(
        tables.requests("place_order"), tables
    )
    return Changes(
        whole={"products": orders.apply_stock_deductions(order_decisions, tables)},
        added={
            **orders.build_orders_and_lines(order_decisions),
            "audit_log": audit_log(tables, order_decisions.where("accepted")),
            "outcomes": to_outcome_rows(order_decisions, "order_id"),
        },
    )


def order_increments(
    spark: SparkSession, source: Source, output: str | None
) -> IncrementalJob:
    """Create an incremental job for order requests that stores its state in ``output``."""
    return IncrementalJob(spark, source, output, ["place_order"], _apply_orders)


def marketplace_increments(
    spark: SparkSession, source: Source, output: str | None
) -> IncrementalJob:
    """Create an incremental job for order, payment, review and commission requests."""

    def load_initial_history(tables: Tables) -> dict[str, OrderHistory]:
        return {"opening": OrderHistory.of(tables).computed()}

    return IncrementalJob(
        spark, source, output, KINDS, _apply_requests, load_initial_history
    )


def marketplace_catch_up(
    spark: SparkSession, source: Source, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Process the orders, payments, reviews and commissions not yet applied to ``output``.

    The resulting tables match those of a single full run. Returns every request's outcome with the
    ID of the inserted row and, for commissions, the total sales.
    """
    job = marketplace_increments(spark, source, output)
    job.run(increments)
    output_tables = job.tables()
    return (
        output_tables["outcomes"]
        .where(F.col("kind").isin(*KINDS))
        .join(output_tables.read(TRACED_COMMISSIONS), "seq", "left")
        .select("seq", "kind", "accepted", "new_id", "total_sales")
    )


def marketplace_resume(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Test recovery by restarting the order job mid-increment; return stock and order totals."""
    job = order_increments(spark, source, output)
    job.run_with_a_stop()
    return _summarize_product_activity(Tables(spark, source), job.tables())


def _summarize_product_activity(before: Tables, after: Tables) -> DataFrame:
    """Return each product's closing stock and totals for orders added between two snapshots."""
    new_order_totals = (
        after["order_items"]
        .where(F.col("order_item_id") > before.last_id("order_items"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.max("order_id").alias("last_order_id"),
        )
    )
    return (
        after["products"]
        .join(new_order_totals, "product_id", "left")
        .select(
            "product_id",
            F.col("stock_qty").alias("closing_stock"),
            F.zeroifnull("orders").alias("new_orders"),
            F.zeroifnull("units").alias("new_units"),
            "last_order_id",
        )
    )
