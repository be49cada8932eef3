"""Simple lookup and summary queries on the marketplace tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import (
    COMMISSION_RATE,
    commission,
    line_value,
    coalesce_to_zero,
    total,
)
from daybook.functions.ratings import mean_rating, rating_aggregates
from daybook.functions.text import is_one_of
from daybook.functions.times import in_month, month_of
from daybook.operators.joins import update_rows
from daybook.plans.marketplace import reviews
from daybook.plans.marketplace.commissions import get_sales_lines
from daybook.schemas import TIME, TOTAL
from daybook.sources.tables import Source, Tables


def orders_with_status(
    spark: SparkSession, source: Source, status: str = "Delivered"
) -> DataFrame:
    """List orders with the given status (case-insensitive)."""
    return Tables(spark, source)["shop_orders"].where(
        is_one_of(F.col("order_status"), status)
    )


def orders_in_month(
    spark: SparkSession, source: Source, month: str = "2025-06"
) -> DataFrame:
    """List orders placed in the given calendar month (yyyy-MM)."""
    return Tables(spark, source)["shop_orders"].where(in_month("order_date", month))


def orders_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per month. Undated orders are grouped under a null month."""
    by_month = Tables(spark, source)["shop_orders"].groupBy(
        month_of("order_date").alias("sales_month")
    )
    return by_month.agg(F.count("*").alias("order_count"))


def order_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """List order requests with the product's price and opening stock, or nulls if unknown."""
    tables = Tables(spark, source)
    requests = tables.requests("place_order", columns=["product_id", "quantity"])
    return requests.join(tables["products"], "product_id", "left").select(
        "seq", "product_id", "quantity", "price", "stock_qty"
    )


def opening_stock_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag order requests that exceed the opening stock. A null quantity or stock level passes."""
    verdict = F.when(F.col("stock_qty") < F.col("quantity"), "short").otherwise(
        "passes"
    )
    return order_quotes(spark, source).select(
        "seq", "product_id", verdict.alias("verdict")
    )


def vendor_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List sales lines for known vendors, with order and product details."""
    tables = Tables(spark, source)
    return (
        get_sales_lines(tables)
        .join(tables["sellers"], "vendor_id")
        .select(
            "order_item_id",
            "order_date",
            "company_name",
            "product_name",
            "quantity",
            "item_price",
        )
    )


def line_commissions(spark: SparkSession, source: Source) -> DataFrame:
    """Split each order line's value, without rounding, into commission and the vendor's share."""
    commission_amount = line_value() * F.lit(COMMISSION_RATE)
    return Tables(spark, source)["order_items"].select(
        "order_item_id",
        line_value().cast(TOTAL).alias("line_value"),
        commission_amount.cast("decimal(38,4)").alias("commission"),
        (line_value() - commission_amount).cast("decimal(38,4)").alias("vendor_share"),
    )


def order_commissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stored order's total (0.00 without lines) and commission, rounded to cents."""
    tables = Tables(spark, source)
    order_totals = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(total(line_value()).alias("value"))
    )
    return (
        tables["shop_orders"]
        .join(order_totals, "order_id", "left")
        .select("order_id", coalesce_to_zero("value").alias("order_total"))
        .withColumn("commission_amount", commission("order_total"))
    )


def gross_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Sum all order line values. The total is null if there are no non-null values."""
    return Tables(spark, source)["order_items"].agg(
        total(line_value()).alias("total_sales")
    )


def purchase_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines that make a customer eligible to review a product."""
    return reviews.get_stored_purchases(Tables(spark, source)).agg(
        F.count("*").alias("purchases")
    )


def review_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each submitted review with whether the customer has ordered the product."""
    tables = Tables(spark, source)
    requests = tables.requests("add_review", columns=reviews.CUSTOMER_PRODUCT_KEY).drop(
        "kind"
    )
    return reviews.flag_verified_purchases(requests, reviews.get_all_purchases(tables))


def mean_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewed product's mean verified-purchase rating, to four decimal places."""
    valid_reviews = reviews.get_valid_reviews(Tables(spark, source))
    rating_stats = valid_reviews.groupBy("product_id").agg(*rating_aggregates())
    return rating_stats.select(
        "product_id", "rating_count", mean_rating(4).alias("mean_rating")
    )


def repriced_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with their latest price update applied, even if the new price is null."""
    tables = Tables(spark, source)
    latest_price = F.max_by("price", "seq").alias("price")
    prices = tables.deliveries("update_product").groupBy("product_id").agg(latest_price)
    return update_rows(tables["products"], prices, "product_id", flag="repriced")


def stock_snapshot(
    spark: SparkSession, source: Source, as_of: str | None = None
) -> DataFrame:
    """Return each product's stock level, labelled with a single snapshot timestamp.

    ``as_of`` is a timestamp, or "now" for the current time. Defaults to the latest request time.
    """
    tables = Tables(spark, source)
    if as_of == "now":
        timestamp = F.date_trunc("second", F.current_timestamp())
    else:
        timestamp = (
            F.lit(as_of)
            if as_of
            else tables["requests"].select(F.max("called_at")).scalar()
        )
    counted_at = timestamp.cast(TIME).alias("counted_at")
    return tables["products"].select("product_id", "stock_qty", counted_at)
