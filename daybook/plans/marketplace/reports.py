"""Reports on sales, customers, ratings and vendors. Ties are broken by lowest id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import line_value, coalesce_to_zero, total
from daybook.functions.ratings import RATING_AGG_COLUMNS, mean_rating, rating_aggregates
from daybook.functions.times import in_month
from daybook.operators.joins import force_reshuffle
from daybook.plans.marketplace.commissions import get_sales_lines
from daybook.plans.marketplace.payments import get_completed_payments
from daybook.plans.marketplace.reviews import get_valid_reviews
from daybook.sources.tables import Source, Tables


def units_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units sold for each stored product that has order lines, including cancelled orders."""
    tables = Tables(spark, source)
    sales = (
        tables["order_items"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_sold"))
    )
    return (
        tables["products"]
        .select("product_id", "product_name")
        .join(sales, "product_id")
    )


def sales_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """List products with sales by units sold, descending with nulls last."""
    return units_sold(spark, source).orderBy(
        F.desc_nulls_last("total_sold"), "product_id"
    )


def top_products(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Report the top ``k`` products by units sold, not by revenue."""
    return sales_ranking(spark, source).limit(k)


def customer_spending(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each paying customer's completed payments. ``total_orders`` counts those payments."""
    tables = Tables(spark, source)
    customer_totals = (
        get_completed_payments(tables)
        .join(tables["shop_orders"], "order_id")
        .groupBy(F.col("customer_id").alias("user_id"))
        .agg(F.count("*").alias("total_orders"), total("amount").alias("total_spend"))
    )
    return (
        tables["shop_users"]
        .select("user_id", "user_name")
        .join(customer_totals, "user_id")
    )


def top_customers(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Report the top ``k`` customers by total completed payments for stored orders."""
    sort_cols = F.desc_nulls_last("total_spend"), "user_id"
    return customer_spending(spark, source).orderBy(*sort_cols).limit(k)


def product_vendor_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Report the mean rating of each reviewed product that has a vendor, highest first."""
    tables = Tables(spark, source)
    return (
        get_valid_reviews(tables)
        .groupBy("product_id")
        .agg(*rating_aggregates())
        .join(tables["products"], "product_id")
        .join(tables["sellers"], "vendor_id")
        .select(
            "product_id",
            "product_name",
            F.col("company_name").alias("vendor_name"),
            mean_rating(2).alias("average_rating"),
        )
        .orderBy(F.desc_nulls_last("average_rating"), "product_id")
    )


def order_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each order as settled, overpaid or underpaid based on its completed payments."""
    tables = Tables(spark, source)
    order_totals = (
        tables["order_items"].groupBy("order_id").agg(total(line_value()).alias("owed"))
    )
    paid_totals = (
        get_completed_payments(tables)
        .groupBy("order_id")
        .agg(total("amount").alias("paid"))
    )
    balance = coalesce_to_zero("owed") - coalesce_to_zero("paid")
    verdict = (
        F.when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        tables["shop_orders"]
        .join(order_totals, "order_id", "left")
        .join(paid_totals, "order_id", "left")
        .select(
            "order_id",
            coalesce_to_zero("owed").alias("order_total"),
            coalesce_to_zero("paid").alias("paid_total"),
            balance.alias("balance"),
            verdict.alias("verdict"),
        )
    )


def vendor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate product count, sales and verified-purchase ratings to one row per vendor."""
    tables = Tables(spark, source)
    product_sales = (
        tables["order_items"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), total(line_value()).alias("sales"))
    )
    rating_stats = (
        get_valid_reviews(tables).groupBy("product_id").agg(*rating_aggregates())
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("units", "sales", *RATING_AGG_COLUMNS)
    ]
    vendor_totals = (
        tables["products"]
        .join(product_sales, "product_id", "left")
        .join(rating_stats, "product_id", "left")
        .groupBy("vendor_id")
        .agg(F.count("*").alias("products"), *sum_exprs)
    )
    return (
        tables["sellers"]
        .join(vendor_totals, "vendor_id", "left")
        .select(
            "vendor_id",
            "company_name",
            F.zeroifnull("products").alias("product_count"),
            F.zeroifnull("units").alias("units_sold"),
            coalesce_to_zero("sales").alias("total_sales"),
            F.zeroifnull("review_count").alias("review_count"),
            mean_rating(2).alias("average_rating"),
        )
    )


def top_products_by_category_month(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Report the top ``k`` products by units sold for each category and month."""
    # Spark keeps only each task's top k rows per group before this window's shuffle.
    rank_window = Window.partitionBy("sales_month", "category").orderBy(
        F.desc("total_sold"), "product_id"
    )
    return (
        get_sales_lines(Tables(spark, source))
        .where(F.col("quantity").isNotNull())
        .groupBy("sales_month", "category", force_reshuffle("product_id"))
        .agg(F.sum("quantity").alias("total_sold"))
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= k)
        .select("sales_month", "category", "sales_rank", "product_id", "total_sold")
    )


def stock_cover(
    spark: SparkSession, source: Source, month: str = "2025-06"
) -> DataFrame:
    """List products whose current stock is below their units sold in the given month."""
    return (
        get_sales_lines(Tables(spark, source))
        .where(in_month("order_date", month) & (F.col("quantity") > 0))
        .groupBy(force_reshuffle("product_id"), "vendor_id", "stock_qty")
        .agg(F.sum("quantity").alias("units_sold"))
        .withColumn("units_to_order", F.col("units_sold") - F.col("stock_qty"))
        .where(F.col("units_to_order") > 0)
    )
