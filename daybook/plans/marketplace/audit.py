"""Audit logging for placed orders and product updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import union_by_name
from daybook.operators.timeline import assign_ids
from daybook.schemas import AUDIT_LOG, ID, TIME, Field
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Source, Tables

# (action, affected table) pairs as recorded in the audit log.
PRODUCT_UPDATED = ("Update Product", "Products")
ORDER_PLACED = ("PlaceOrder", "Orders")

# The audit log schema plus the source request's ``seq``, used to avoid logging an update twice.
TRACED_LOG = AUDIT_LOG.extended(Field("seq", ID))

UPDATE_COLUMNS = ("seq", "called_at", "product_id")
ENTRY_COLUMNS = ("seq", "user_id", "action", "table_affected", "logged_at")


def build_update_entries(updates: DataFrame, tables: Tables) -> DataFrame:
    """Build one audit entry per product update, attributed to the vendor's owner.

    Updates to products without an owner are skipped.
    """
    owners = (
        tables["products"]
        .join(tables["sellers"].where(F.col("user_id").isNotNull()), "vendor_id")
        .select("product_id", "user_id")
    )
    updates_with_owner = updates.select(*UPDATE_COLUMNS).join(owners, "product_id")
    return _entries(updates_with_owner, "user_id", *PRODUCT_UPDATED)


def build_order_entries(orders: DataFrame) -> DataFrame:
    """Build one audit entry per order, attributed to its customer."""
    return _entries(orders, "customer_id", *ORDER_PLACED)


def _entries(events: DataFrame, user_column: str, action: str, table: str) -> DataFrame:
    return events.select(
        "seq", user_column, F.lit(action), F.lit(table), "called_at"
    ).toDF(*ENTRY_COLUMNS)


def filter_unlogged_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the requests that have no audit entry yet."""
    if "audit_log" not in tables:
        return requests
    return requests.join(tables.read(TRACED_LOG), "seq", "left_anti")


def get_job_timestamp() -> Column:
    """Return the current time truncated to seconds, for entries without a request timestamp."""
    return F.date_trunc("second", F.current_timestamp()).cast(TIME)


def build_deduction_log(order_lines: DataFrame, tables: Tables) -> DataFrame:
    """Build audit entries for accepted order lines' stock deductions, assigning ids in line order."""
    updates = order_lines.withColumns(
        {"seq": F.col("order_item_id"), "called_at": get_job_timestamp()}
    )
    entries = build_update_entries(updates, tables)
    last_log_id = tables.last_id("audit_log")
    return assign_ids(entries, ["seq"], log_id=last_log_id).select(AUDIT_LOG.columns)


def audit_log(
    tables: Tables,
    orders: DataFrame | None = None,
    updates: DataFrame | None = None,
    deductions: int = 1,
    audit_updates: bool = True,
) -> DataFrame:
    """Build audit entries with sequential ids for accepted orders and other product updates.

    Each order logs one product update per stock deduction, followed by the order entry. If
    ``audit_updates`` is false, only orders are logged. Requests already in the log are skipped.
    """
    orders = None if orders is None else filter_unlogged_requests(orders, tables)
    updates = None if updates is None else filter_unlogged_requests(updates, tables)
    update_sources = [df for df in (updates, *[orders] * deductions) if df is not None]
    all_updates = union_by_name(
        df.select(*UPDATE_COLUMNS) for df in update_sources
    ).where(F.lit(audit_updates))
    entries = build_update_entries(all_updates, tables)
    if orders is not None:
        entries = entries.union(build_order_entries(orders))
    with_sort_key = entries.withColumn("comes_last", F.col("action") == ORDER_PLACED[0])
    with_ids = assign_ids(
        with_sort_key, ["seq", "comes_last"], log_id=tables.last_id("audit_log")
    )
    return with_ids.select("log_id", *ENTRY_COLUMNS)


def audit_product_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Log every product update request, including no-ops, attributed to the vendor's owner.

    Appends and returns the entries that are not yet in the audit log.
    """
    tables = Tables(spark, source)
    updates = tables.requests("update_product", columns=["called_at", "product_id"])
    entries = audit_log(tables, updates=updates)
    publish(spark, output, Changes(added={"audit_log": entries}))
    return entries
