"""Historical order state needed to process new requests."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import total
from daybook.operators.joins import union_by_name
from daybook.plans.marketplace.commissions import (
    VENDOR_MONTH,
    aggregate_monthly_sales,
    get_sales_lines,
)
from daybook.plans.marketplace.reviews import get_stored_purchases
from daybook.schemas import TABLES
from daybook.session import run_concurrently
from daybook.sources.folders import materialize, stage
from daybook.sources.tables import Tables

_ORDER_TABLES = ("shop_orders", "order_items")


@dataclass(frozen=True)
class OrderHistory:
    """The highest order and line ids, customer purchases and monthly vendor sales.

    ``early_lines`` holds early-arriving lines that reference an order id above the current
    maximum. They are counted once an order is assigned that id.
    """

    last_ids: Mapping[str, int]
    purchases: DataFrame
    sales: DataFrame
    early_lines: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "OrderHistory":
        """Build the history from all stored orders."""
        max_ids = run_concurrently(
            tables.spark, *[partial(tables.last_id, n) for n in _ORDER_TABLES]
        )
        last_ids = dict(zip(_ORDER_TABLES, max_ids))
        return cls(
            last_ids,
            get_stored_purchases(tables),
            aggregate_monthly_sales(get_sales_lines(tables)).drop("line_count"),
            tables["order_items"].where(F.col("order_id") > last_ids["shop_orders"]),
        )

    def computed(self) -> "OrderHistory":
        """Return a copy of the history, materialized in the shared folder for reuse."""
        # Preserve the partitioning of purchases: a Parquet split would be too large to aggregate.
        dfs = run_concurrently(
            self.sales.sparkSession,
            lambda: materialize(self.purchases),
            lambda: stage(self.sales),
            lambda: stage(self.early_lines),
        )
        return OrderHistory(self.last_ids, *dfs)

    def continued(self, tables: Tables) -> "OrderHistory":
        """Return the history, incrementally updated with orders appended to the same tables.

        Only new orders are joined. Their ids exceed all previous ids, so scans skip older files.
        """

        def get_new_rows(name: str) -> DataFrame:
            return tables[name].where(F.col(TABLES[name].key) > self.last_ids[name])

        def get_last_id(name: str) -> int:
            max_id = F.coalesce(F.max(TABLES[name].key), F.lit(self.last_ids[name]))
            return get_new_rows(name).agg(max_id).first()[0]

        last_order_id = get_last_id("shop_orders")
        if last_order_id == self.last_ids["shop_orders"]:
            return self
        is_new_order = F.col("order_id") > self.last_ids["shop_orders"]
        lines = union_by_name([self.early_lines, get_new_rows("order_items")]).where(
            is_new_order
        )
        sales = union_by_name(
            [self.sales, aggregate_monthly_sales(get_sales_lines(tables, lines))]
        )
        return OrderHistory(
            {"shop_orders": last_order_id, "order_items": get_last_id("order_items")},
            self.purchases.union(get_stored_purchases(tables, lines)),
            sales.groupBy(*VENDOR_MONTH).agg(total("total_sales").alias("total_sales")),
            self.early_lines.where(F.col("order_id") > last_order_id),
        )
