"""Payment validation and recording. Amounts are not checked against order totals here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import is_one_of, is_not_one_of, to_canonical_value
from daybook.operators.joins import flag_key_exists
from daybook.operators.rows import (
    conform_to_table,
    validate_requests,
    if_accepted,
    to_outcome_rows,
)
from daybook.operators.timeline import assign_ids
from daybook.plans.marketplace.audit import audit_log
from daybook.plans.marketplace.orders import (
    decide_order_requests,
    build_orders_and_lines,
    apply_stock_deductions,
)
from daybook.schemas import PAY_METHODS, PAYMENT_STATUSES, PAYMENTS
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables


def get_completed_payments(tables: Tables) -> DataFrame:
    """Return the ``order_id`` and ``amount`` of completed payments.

    Includes rows from the payments table and unprocessed requests from the request log that
    reference an order by id and do not have an invalid payment method.
    """
    is_completed = is_one_of(F.col("payment_status"), "Completed")
    logged_payments = (
        tables.logged("add_payment")
        .where(is_completed & F.isnull("order_seq"))
        .where(~is_not_one_of(F.col("pay_method"), PAY_METHODS))
        .select("seq", "order_id", "amount")
        .distinct()
    )
    stored_payments = (
        tables["payments"].where(is_completed).select("order_id", "amount")
    )
    return stored_payments.union(tables.undecided(logged_payments).drop("seq"))


def get_previously_placed_orders(tables: Tables) -> DataFrame:
    """Return the ``order_seq`` and ``order_id`` of orders placed in previous runs."""
    placed = tables["outcomes"].where(
        (F.col("kind") == "place_order") & F.col("accepted")
    )
    return placed.select(
        F.col("seq").alias("order_seq"), F.col("new_id").alias("order_id")
    )


def match_to_stored_orders(requests: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return payments that reference an order by id, flagging unknown ids as ``bad_order``."""
    requests_by_id = requests.where(F.isnull("order_seq")).drop("order_seq")
    payments = flag_key_exists(requests_by_id, "order_id", stored_orders, "known")
    is_unknown_order = F.col("order_id").isNotNull() & ~F.col("known")
    return payments.withColumn("bad_order", is_unknown_order).drop("known")


def match_to_new_orders(
    requests: DataFrame, orders: DataFrame, tables: Tables
) -> DataFrame:
    """Resolve ``order_id`` for payments that reference an order request by ``order_seq``.

    The order request may come from ``orders`` or a previous run. ``bad_order`` flags payments
    whose order request was rejected, does not precede the payment or does not exist.
    """
    new_orders = orders.where("accepted").select(
        F.col("seq").alias("order_seq"), "order_id"
    )
    return (
        requests.where(F.col("order_seq").isNotNull())
        .drop("order_id")
        .join(
            new_orders.union(get_previously_placed_orders(tables)), "order_seq", "left"
        )
        .withColumn(
            "bad_order", F.isnull("order_id") | (F.col("order_seq") >= F.col("seq"))
        )
        .drop("order_seq")
    )


def decide_payments(payments: DataFrame, tables: Tables) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``payment_id``, and normalize method and status."""
    method = F.col("pay_method")
    status = F.col("payment_status")
    validated = validate_requests(
        payments,
        bad_enum=is_not_one_of(method, PAY_METHODS)
        | is_not_one_of(status, PAYMENT_STATUSES),
        bad_order=F.col("bad_order"),
    ).withColumns(
        {
            "pay_method": F.when(
                F.col("accepted"), to_canonical_value(method, PAY_METHODS)
            ),
            "payment_status": F.when(
                F.col("accepted"), to_canonical_value(status, PAYMENT_STATUSES)
            ),
        }
    )
    last_id = tables.last_id("payments")
    return assign_ids(
        validated.drop("bad_order"), ["seq"], F.col("accepted"), payment_id=last_id
    )


def build_payment_rows(payments: DataFrame) -> DataFrame:
    """Return accepted payments, conformed to the payments table schema."""
    return conform_to_table(PAYMENTS, payments.where("accepted"))


def record_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate payments for stored orders and append the accepted ones.

    Writes the new payments and the per-request decisions, and returns the decisions.
    """
    tables = Backlog(spark, source)
    requests = tables.requests("add_payment")
    payments = decide_payments(
        match_to_stored_orders(requests, tables["shop_orders"]), tables
    )
    changes = Changes(
        whole={
            "decisions": payments.select("seq", "accepted", "reason", *PAYMENTS.columns)
        },
        added={
            "payments": build_payment_rows(payments),
            "outcomes": to_outcome_rows(payments, "payment_id"),
        },
    )
    return publish(spark, output, changes)["decisions"]


def place_and_pay_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Place orders and link each subsequent payment to its newly assigned order id.

    A rejected payment does not roll back its order. Writes the products, the new orders, lines,
    payments and audit entries, and the payment decisions. Returns the decisions.
    """
    tables = Backlog(spark, source)
    orders = decide_order_requests(tables.requests("place_order"), tables)
    requests = tables.requests("add_payment")
    payments = decide_payments(match_to_new_orders(requests, orders, tables), tables)
    decisions = payments.select(
        "seq", "reason", "payment_id", if_accepted("order_id"), "amount"
    )
    changes = Changes(
        whole={
            "decisions": decisions,
            "products": apply_stock_deductions(orders, tables),
        },
        added={
            **build_orders_and_lines(orders),
            "payments": build_payment_rows(payments),
            "audit_log": audit_log(tables, orders.where("accepted")),
            "outcomes": to_outcome_rows(orders, "order_id").union(
                to_outcome_rows(payments, "payment_id")
            ),
        },
    )
    return publish(spark, output, changes)["decisions"]
